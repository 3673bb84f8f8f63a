"""Near-duplicate documents: a Hamming join of MinHash signatures, then exact similarity.

Each document is the set of its word shingles. A signature holds one 16-bit
value for each of 32 hash orders; two sets differ in about as large a share of
values as their Jaccard distance. The signature is split into 8 chunks of 4
values. Two signatures that differ in at most 15 values differ in at most one
value of some chunk, so looking up every chunk with each one value left out
finds all such pairs. At a similarity of 0.8, one pair in a million is
missed; more similar ones are missed less often still.

Documents that meet in a lookup form candidate groups. Inside a group the
full sets are compared, block against block, and only enough links are
passed on to keep each component joined. Documents with equal sets stand for
one another from the start, so large groups of copies cost one comparison.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm import hashing
from channelhouse.llm.components import connected_components
from channelhouse.llm.memory import give_back_memory
from channelhouse.session import new_work_dir

CHUNKS, CHUNK_VALUES = 8, 4
_ORDERS = np.random.Generator(np.random.PCG64(7)).integers(
    0, 2**63, (2, CHUNKS * CHUNK_VALUES), dtype=np.uint64)
_FACTOR, _SHIFT = _ORDERS[0] * np.uint64(2) + np.uint64(1), _ORDERS[1]
# A block of documents compared at once holds about this many shingles and documents.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 1_000


def signature(distinct: np.ndarray) -> np.ndarray:
    """The 32 16-bit MinHash values of a non-empty set of shingle hashes."""
    least = np.full(len(_SHIFT), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(distinct), 4096):
        part = distinct[at:at + 4096, None] * _FACTOR + _SHIFT
        np.minimum(least, part.min(axis=0), out=least)
    return hashing.mix(least) & np.uint64(0xFFFF)


def lookup_keys(values: np.ndarray) -> np.ndarray:
    """A key for each chunk and each value of it that may differ."""
    chunks = values.reshape(CHUNKS, CHUNK_VALUES)
    keys = np.empty((CHUNKS, CHUNK_VALUES), dtype=np.uint64)
    for out in range(CHUNK_VALUES):
        packed = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(out)
        for k in range(CHUNK_VALUES):
            if k != out:
                packed = (packed << np.uint64(16)) | chunks[:, k]
        keys[:, out] = packed
    return hashing.mix(keys.ravel())


def _sets(texts: pa.Array, size: int):
    """The sorted distinct shingle hashes of each text."""
    for at in range(0, len(texts), 500):
        for block in hashing.blocks(texts.slice(at, 500).to_pylist()):
            for run in hashing.shingles(hashing.words(block, hashing.NOT_SPACE), size):
                yield np.unique(run)


def _indexed(size: int):
    """Column function: set size, a digest of the set, and its lookup keys."""
    @F.arrow_udf("struct<n:bigint,set_id:binary,keys:array<bigint>>")
    def index(text: pa.Array) -> pa.Array:
        counts, digests, keys = [], [], []
        for distinct in _sets(text, size):
            counts.append(len(distinct))
            digests.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest())
            if len(distinct):
                keys.append(lookup_keys(signature(distinct)).view(np.int64))
        give_back_memory()
        width = CHUNKS * CHUNK_VALUES
        ends = np.concatenate([[0], np.cumsum(np.array(counts, dtype=np.int64) > 0) * width])
        flat = np.concatenate(keys) if keys else np.zeros(0, dtype=np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
            names=["n", "set_id", "keys"])
    return index


def _packed_sets(size: int):
    """Column function: the set itself, 8 bytes for each hash."""
    @F.arrow_udf("binary")
    def pack(text: pa.Array) -> pa.Array:
        packed = pa.array((s.tobytes() for s in _sets(text, size)), pa.binary())
        give_back_memory()
        return packed
    return pack


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes every two of the sets share, by products of 0/1 matrices."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    edge = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1], [True]]))
    column = np.repeat(np.arange(len(edge) - 1), np.diff(edge))
    shared = np.repeat(np.diff(edge) > 1, np.diff(edge))
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.concatenate([[False], column[1:] != column[:-1]])) if len(column) else column
    counts = np.zeros((len(sets), len(sets)))
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        counts += part @ part.T
    return counts


def _links(percent: int):
    """For one block of documents: each one with the least document it is joined to."""
    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        packed = table.column("shingles").combine_chunks().take(pa.array(order))
        sets = [np.frombuffer(raw.as_buffer(), dtype=np.uint64) for raw in packed]
        sizes = np.array([len(s) for s in sets])
        shared = _shared_counts(sets)
        near = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        root = np.full(len(ids), -1)
        for seed in range(len(ids)):
            if root[seed] < 0:
                edge = np.array([seed])
                while len(edge):
                    root[edge] = seed
                    edge = np.flatnonzero(near[edge].any(axis=0) & (root < 0))
        tied = root != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[tied], pa.int64()),
                         "b": pa.array(ids[root[tied]], pa.int64())})
    return link


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar.

    ``docs`` has doc_id and text. A word is a run of anything but ASCII white
    space, A-Z lower-cased; a set holds the distinct runs of ``size`` words, or
    the whole sequence if there are fewer. Returns one row per input row:
    doc_id, n_shingles, component_id (least doc_id reachable over links, itself
    included) and kept (doc_id is that least one). Null texts and texts without
    words have no shingles and no links. Rows without a doc_id stay alone, with
    a null component, and are kept; rows that repeat a doc_id are marked alike.

    Work within one candidate group grows with the square of its distinct sets.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.select("doc_id", _indexed(size)("text").alias("i")).select("doc_id", "i.*").write.parquet(
        f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    filled = index.where("n > 0 and doc_id is not null")
    first = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    alone = filled.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    entries = alone.select("doc_id", F.explode("keys").alias("key"))
    meeting = entries.groupBy("key").agg(
        F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    met = entries.join(meeting.select("key", "b"), "key").select(F.col("doc_id").alias("a"), "b")
    groups = connected_components(met, f"{folder}/candidates")

    grouped = groups.join(alone.select("doc_id", "n").dropDuplicates(["doc_id"]),
                          F.col("node") == F.col("doc_id")).select("doc_id", "n", "component")
    # Sizes of similar sets differ by a factor of at most 100/percent, so large
    # groups are split by size class, and only neighbouring classes are compared.
    step = float(np.log(100 / percent + 1e-6)) if percent < 100 else 1e-6
    totals = grouped.groupBy("component").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n").alias("total"))
    parts = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCUMENTS),
                       F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("long")
    placed = grouped.join(totals.select("component", parts.alias("parts")), "component").select(
        "doc_id", "component", "parts",
        F.when(F.col("parts") > 1, F.floor(F.log("n") / step)).otherwise(0).alias("band"),
        F.pmod(F.xxhash64("doc_id"), "parts").alias("part")).alias("p")
    # Blocks are numbered by band and part; a document goes to every pair of
    # blocks that holds its own block and one of the same or a neighbouring band.
    own = F.struct(F.col("band"), F.col("part"))
    others = F.flatten(F.transform(
        F.when(F.col("parts") > 1, F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))
        .otherwise(F.array("band")),
        lambda band: F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                                 lambda part: F.struct(band.alias("band"), part.alias("part")))))
    packed = (docs.join(placed, "doc_id").dropDuplicates(["doc_id"])
              .withColumn("shingles", _packed_sets(size)("text"))
              .select("doc_id", "shingles", "component", own.alias("own"),
                      F.explode(others).alias("other")))
    pairs = packed.groupBy("component", F.least("own", "other").alias("x"),
                           F.greatest("own", "other").alias("y"))
    links = pairs.applyInArrow(_links(percent), "a bigint, b bigint")
    joined = connected_components(links, f"{folder}/links")

    classes = first.join(joined, F.col("first") == F.col("node"), "left").select(
        F.col("set_id").alias("of"), F.coalesce("component", "first").alias("component_id"))
    with_set = index.withColumn("key", F.when(F.col("n") > 0, F.col("set_id")))
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), "doc_id")
    return with_set.join(classes, F.col("key") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))

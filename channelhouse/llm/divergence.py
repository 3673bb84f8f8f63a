"""How far the sources of a language differ in the words that they use.

Each source gives every term of its language a probability, which depends only on
how often the term occurs in the source: its count level. So two sources are
compared by a joint table that says how many terms have level a in one and level b
in the other. All these tables come from one matrix: a row for each term, and a
column for each source and level that is 1 where the term has that level there.
The matrix times its transpose holds every joint table. Spark deals the terms out
in blocks; the products of a block are exact, and their prices, the differences of
probability, are added up over all blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.operators.ranking import top_k_within
from channelhouse.session import new_work_dir

LEAST_DOCS = 30
TOP_TERMS = 50
# Probabilities are whole numbers of this fraction; each count is raised by ADDED first.
SCALE = 10**9
ADDED = 5
BLOCK_TERMS = 1024
BLOCK_COLUMNS = 1024
HELD_TERMS = 400_000

_LETTERS = {*range(65, 91), *range(97, 123), *range(128, 256)}
_TO_WORDS = bytes(b if b in _LETTERS else 32 for b in range(256)).lower()
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("docs", pa.int64())])
_DIFFERENCES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()),
                          ("value", pa.int64())])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, in parts to be added up."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def parts() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            terms = pa.array([term.decode() for term in n], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), terms,
                 pa.array(n.values(), pa.int64()), pa.array([docs[term] for term in n], pa.int64())], schema=_COUNTS)
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            words = text.as_py().encode().translate(_TO_WORDS).split()
            n, docs = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            n.update(words)
            docs.update(set(words))
        if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
            yield from parts()
    yield from parts()


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def term_counts(docs: DataFrame, folder: str) -> DataFrame:
    """One row for each kept term of a language: its occurrences, in all (n) and by source (counts)."""
    columns = "lang string, source string, term string, n bigint, docs bigint"
    counts = (docs.select("lang", "source", "text").mapInArrow(_counted, columns)
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return _stored(terms.where(F.col("docs") >= LEAST_DOCS).drop("docs"), f"{folder}/terms")


def _probability(n: Column, total: Column, kept: Column) -> Column:
    share = (F.lit(SCALE).cast("decimal(10,0)") * (n + ADDED).cast("decimal(20,0)"))
    return F.call_function("div", share, (total + ADDED * kept).cast("decimal(20,0)")) + 1


def source_totals(docs: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """Every source of a language: occurrences of kept terms there (n) and in the language (lang_n), and kept terms."""
    of_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n").alias("lang_n"))
    of_source = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    every = docs.select("lang", "source").distinct()
    return _stored(every.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
                   .fillna(0, ["n", "kept", "lang_n"]), f"{folder}/sources")


def _levels(counts: pa.ListArray, sources: list[str]) -> np.ndarray:
    """Occurrences by term and source."""
    flat = counts.flatten()
    number = {source: at for at, source in enumerate(sources)}
    names = flat.field("source").dictionary_encode()
    at = np.array([number[name] for name in names.dictionary.to_pylist()], dtype=np.int64)
    levels = np.zeros((len(counts), len(sources)), dtype=np.int64)
    sizes = np.diff(counts.offsets.to_numpy())
    levels[np.repeat(np.arange(len(counts)), sizes), at[names.indices.to_numpy()]] = flat.field("n").to_numpy()
    return levels


def _indicators(levels: np.ndarray, totals: list[int], kept: int) -> Iterator[tuple]:
    """Runs of sources with their indicator columns: first source, columns, their probabilities, where sources start."""
    first, columns, prices, starts = 0, [], [], []
    for source, total in enumerate(totals):
        values, at = np.unique(levels[:, source], return_inverse=True)
        starts.append(len(prices))
        columns.append((at[:, None] == np.arange(len(values))).astype(np.float32))
        prices += [1 + SCALE * (int(value) + ADDED) // (total + ADDED * kept) for value in values]
        if len(prices) >= BLOCK_COLUMNS or source == len(totals) - 1:
            yield first, np.hstack(columns), np.array(prices, dtype=np.int64), starts
            first, columns, prices, starts = source + 1, [], [], []


def differences(levels: np.ndarray, totals: list[int], kept: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Summed differences of probability between sources, as tiles: first row, first column, values.

    Tiles cover each pair of sources at least in one order. A term counts below
    2^24 times in a joint table, so that products of single floats are exact.
    """
    for left, a, p, rows in _indicators(levels, totals, kept):
        for right, b, q, columns in _indicators(levels, totals, kept):
            if right >= left:
                joint = (a.T @ b).astype(np.int64)
                joint *= np.abs(p[:, None] - q)
                yield left, right, np.add.reduceat(np.add.reduceat(joint, rows, axis=0), columns, axis=1)


def _multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, kept, sources, terms in zip(*batch.columns):
            totals = sources.values.field("n").to_pylist()
            names = sources.values.field("source").to_pylist()
            for left, right, tile in differences(_levels(terms.values, names), totals, kept.as_py()):
                i, j = np.indices(tile.shape).reshape(2, -1) + [[left], [right]]
                once = i < j
                held = pa.array(names, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * int(once.sum()), pa.string()), held.take(pa.array(i[once])),
                     held.take(pa.array(j[once])), pa.array(tile.ravel()[once])], schema=_DIFFERENCES)


def source_differences(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Every two sources of a language (source, item), with the summed difference of all kept terms (value)."""
    of_lang = sources.groupBy("lang", "kept").agg(
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources"))
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("kept") / BLOCK_TERMS))
    kept = sources.select("lang", "kept").distinct()
    blocks = terms.join(F.broadcast(kept), "lang").groupBy("lang", block.alias("block")).agg(
        F.collect_list("counts").alias("terms"))
    parts = blocks.join(of_lang, "lang").select("lang", "kept", "sources", "terms").mapInArrow(
        _multiplied, "lang string, source string, item string, value bigint")
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    names = of_lang.select("lang", F.explode("sources.source").alias("source"), F.col("sources.source").alias("all"))
    pairs = names.select("lang", "source", F.explode("all").alias("item")).where("source <> item")
    both = summed.unionAll(summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return pairs.join(both, ["lang", "source", "item"], "left").fillna(0, ["value"])


def typical_terms(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Terms likelier in a source than in its language (item), with the difference (value)."""
    own = terms.select("lang", F.col("term").alias("item"), F.col("n").alias("in_lang"), F.inline("counts"))
    totals = sources.withColumnRenamed("n", "total")
    p = _probability(F.col("n"), F.col("total"), F.col("kept"))
    q = _probability(F.col("in_lang"), F.col("lang_n"), F.col("kept"))
    return own.join(totals, ["lang", "source"]).select("lang", "source", "item", (p - q).alias("value")).where("value > 0")


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language by the terms that they use.

    ``docs`` has text, lang and source; nulls count as empty strings. Terms are
    runs of letters (ASCII letters and everything beyond ASCII) with A-Z in lower
    case; those in at least LEAST_DOCS documents of a language are kept. Returns
    lang, source, part, item, value and rank. Part ``pair`` ranks all other sources
    by their difference, the sum over kept terms; it is 0 in a language without
    any. Part ``term`` ranks the TOP_TERMS terms that set the source apart from its
    language. Equal values rank by item. A source alone in its language has no
    pairs; an empty table gives no rows. Repeated documents count each time.
    """
    folder = new_work_dir(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = term_counts(docs, folder)
    sources = source_totals(docs, terms, folder)
    order = [F.desc("value"), F.asc("item")]
    in_source = Window.partitionBy("lang", "source").orderBy(*order)
    pairs = source_differences(terms, sources).withColumn("rank", F.row_number().over(in_source))
    top = top_k_within(typical_terms(terms, sources), ["lang", "source"], order, TOP_TERMS)
    result = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*result).unionAll(
        top.withColumn("part", F.lit("term")).select(*result))

"""A Merkle manifest: one digest for a whole dataset, and a short proof for each document.

Each source has a tree over its documents in id order, and one more tree stands
over the sources. Every FAN consecutive nodes of a level become one node of the
next. The digits of a document's rank say where it belongs: grouping them away
one after the other nests a block of documents, a tree of fixed size, in a single
row. The digests of blocks are the nodes of the next tier, which is built alike,
until one node is left. On the way back down each block meets the proof of its own
node, and unnesting it gives the proof of every document.

Every tier is written, so lost executors cost a stage at most. No task holds more
than some blocks, whatever the size of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.operators.ranking import rank_all_within
from channelhouse.session import new_work_dir

FAN = 16
RUNS = 16  # of FAN nodes in a block
STEPS = "array<struct<left:string,right:string>>"


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """One digest of several values: a dash for each null, else its size in bytes, a colon and itself."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return _digest(F.concat(*parts))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: _digest(F.concat(step["left"], node, step["right"])))


def siblings(proof: Column) -> Column:
    """Digests of all siblings of ``proof`` in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _grown(run: Column, nodes: Column) -> Column:
    """Whether a run becomes a node of its own: all do but a node that is alone on its level."""
    return (run > 0) | (F.size(nodes) > 1)


def _parent(run: Column, nodes: Column) -> Column:
    digests = F.transform(nodes, lambda node: node["digest"])
    return F.when(_grown(run, nodes), _digest(F.array_join(digests, ""))).otherwise(digests[0])


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest nodes (tree, place, digest, item) in runs and those in blocks; a block is a node of the next tier."""
    run, block = F.expr(f"place div {FAN}"), F.expr(f"place div {FAN * RUNS}")
    gather = lambda *fields: F.array_sort(F.collect_list(F.struct(*fields)))
    # Both groupings find the rows of a block in one place: a single shuffle.
    runs = (nodes.withColumns({"run": run, "block": block}).repartition("tree", "block")
            .groupBy("tree", "block", "run").agg(gather("place", "digest", "item").alias("nodes"))
            .withColumn("digest", _parent(F.col("run"), F.col("nodes"))))
    return (runs.groupBy("tree", "block").agg(gather("run", "digest", "nodes").alias("runs"))
            .select("tree", F.col("block").alias("place"),
                    _parent(F.col("block"), F.col("runs")).alias("digest"), "runs"))


def _tiers(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Blocks over the nodes, blocks over those, and so on; the last has one row for each tree."""
    tiers = []
    while not tiers or not tiers[-1].where("place > 0").isEmpty():
        tiers.append(_stored(_blocks(nodes), f"{folder}/{len(tiers)}"))
        nodes = tiers[-1].select("tree", "place", "digest", F.lit(0).alias("item"))
    return tiers


def _with_steps(inner: str, number: Column) -> Column:
    """The members of a run or block, each with the step from it to its parent."""
    members = F.col(inner)
    digests = F.transform(members, lambda member: member["digest"])
    join = lambda start, length: F.array_join(F.slice(digests, start, length), "")
    step = lambda at: F.when(_grown(number, members), F.array(F.struct(
        join(F.lit(1), at).alias("left"), join(at + 2, F.lit(FAN + RUNS)).alias("right")))).otherwise(
        F.array().cast(STEPS))
    return F.inline(F.transform(members, lambda member, at: F.struct(member.alias("member"), step(at).alias("step"))))


def _proofs(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Proofs of all nodes under ``tiers``.

    ``tops`` has tree, place (0), proof (what leads from the tree's own root
    upwards) and over (handed down as it is).
    """
    for tier in reversed(tiers):
        # A block and the proof of its node meet by grouping; there are two rows for each block.
        both = tier.select("tree", "place", "runs").unionByName(tops, allowMissingColumns=True)
        met = both.groupBy("tree", "place").agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in ("runs", "proof", "over")))
        runs = met.select("tree", "proof", "over", _with_steps("runs", F.col("place"))).select(
            "tree", F.concat("step", "proof").alias("proof"), "over", "member.run", "member.nodes")
        nodes = runs.select("tree", "proof", "over", _with_steps("nodes", F.col("run")))
        tops = found = nodes.select(
            "tree", "member.place", F.concat("step", "proof").alias("proof"), "over", "member.digest", "member.item")
        tops = tops.drop("digest", "item")
    return found


def document_leaf(text: Column | None = None) -> Column:
    """The leaf of a document, of all it holds; ``text`` stands in for its own text."""
    text = F.col("text") if text is None else text
    return leaf_digest(*(F.col(name) for name in ("doc_id", "source", "lang", "n_chars")), text)


def manifest(leaves: DataFrame) -> DataFrame:
    """Root, the source's root and a proof for every leaf.

    ``leaves`` has doc_id, source, leaf and any other columns that can be
    ordered; all are handed on, but for names that are added here. Adds subroot, root and proof: for each level the
    digests to the ``left`` and ``right`` of the node on the way to the root.
    Null sources form a source, the first. Null ids come first within a source.
    Rows that repeat an id stand in the order of their leaves, so the root
    depends on the rows alone. An empty table gives no rows.
    """
    folder = new_work_dir(leaves.sparkSession, "manifest")
    ranked = lambda df, tree, order: rank_all_within(df, tree, order, "place", "bigint").withColumn(
        "place", F.col("place") - 1)
    leaves = leaves.drop("subroot", "root", "proof")
    held = _stored(leaves.select(
        F.col("source").alias("tree"), F.col("leaf").alias("digest"), "doc_id", F.struct("*").alias("item")),
        f"{folder}/leaves")
    by_source = _tiers(ranked(held, "tree", [F.asc_nulls_first("doc_id"), F.asc("digest")]),
                       f"{folder}/documents")
    subroots = by_source[-1].select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("item"))
    over_sources = _tiers(ranked(subroots, "tree", [F.asc_nulls_first("item")]), f"{folder}/sources")
    top = over_sources[-1].select("tree", "place", F.array().cast(STEPS).alias("proof"), F.col("digest").alias("over"))
    tops = _proofs(over_sources, top).select(
        F.col("item").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof",
        F.struct(F.col("digest").alias("subroot"), F.col("over").alias("root")).alias("over"))
    return _proofs(by_source, tops).select("item.*", "over.subroot", "over.root", "proof")

"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write and reread: cuts the lineage and survives lost executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _towards_least(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the least node it touches."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("n"), F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, F.col("a") == F.col("n"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _flattened(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
    moved = edges.join(least, F.col("a") == F.col("n")).where("b > m").select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with the least node it can reach.

    Alternates two steps that hang nodes on ever smaller neighbours until each
    component is a star; every pass is a handful of aggregations and joins on
    narrow rows, so nothing is gathered in one place. ``folder`` takes the edges
    between passes. Returns node, component; nodes without edges are absent,
    as are null ends and loops.
    """
    edges = _stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    sign = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, turn = edges.agg(sign).first(), 0
    while True:
        turn += 1
        edges = _stored(_flattened(_towards_least(edges)), f"{folder}/{turn}")
        now = edges.agg(sign).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

"""Ranking within groups, for bounded and unbounded rank lists.

``top_k_within`` keeps the first k rows of every group. The row-number window
with a ``rank <= k`` filter plans as a partial WindowGroupLimit before the
shuffle, so even a group holding a third of all rows sends at most k rows per
map task.

``rank_all_within`` numbers every row of every group. A window partitioned by
the group would sort a hot group in one task, so instead the rows are range
partitioned on (group, order keys), which splits a large group over many
tasks; each task numbers its rows locally and a small per-(group, task) count
table gives the offset to add. The count table has at most one row per task
and group boundary. The numbered rows are written once and both sides of the
join read them from there: ranges are drawn from a sample, so a second shuffle
could deal the rows to other tasks than the ones that were counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.session import new_work_dir


def top_k_within(df: DataFrame, group: list[str], order: list[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The first k rows per group by ``order``, numbered 1..k without gaps."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    if not group:
        # A global top-k: take the k rows first, then number them.
        df = df.orderBy(*order).limit(k)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))


def rank_all_within(df: DataFrame, group: str, order: list[Column],
                    rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Number every row within its group by ``order`` (1, 2, ... without gaps).

    ``order`` must end in a unique tie-breaker so the numbering is stable when
    a task is recomputed. The numbered rows go to a new work folder.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    folder = new_work_dir(df.sparkSession, "ranking")
    numbered = (ranged.withColumn("_pid", F.spark_partition_id())
                .withColumn("_rid", F.monotonically_increasing_id()))
    numbered.write.parquet(folder)
    seq = df.sparkSession.read.schema(numbered.schema).parquet(folder)
    per_task = seq.groupBy(F.col(group).alias("_g"), F.col("_pid").alias("_p")).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_g", "_p", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    joined = seq.join(offsets, on=F.col(group).eqNullSafe(F.col("_g"))
                      & (F.col("_pid") == F.col("_p")))
    rank = (F.col("_rid") - F.col("_first") + F.col("_before") + 1).cast(rank_type)
    return joined.select(*df.columns, rank.alias(rank_col))

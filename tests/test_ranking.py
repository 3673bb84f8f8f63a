import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from channelhouse.operators.ranking import rank_all_within, top_k_within


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; one group key is null.
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rnd.randint(0, 40)}")
        rows.append((g, f"v{i:05d}", rnd.randint(0, 50)))
    return rows


def _brute(df, order):
    w = Window.partitionBy("g").orderBy(*order)
    return {(r.g, r.id): r.rank for r in
            df.withColumn("rank", F.row_number().over(w)).collect()}


def test_rank_all_within_matches_window(spark):
    df = spark.createDataFrame(_rows(), "g string, id string, v int").repartition(7)
    order = [F.desc("v"), F.asc("id")]
    got = {(r.g, r.id): r.rank for r in rank_all_within(df, "g", order).collect()}
    assert got == _brute(df, order)


def test_rank_all_within_keeps_every_row_of_a_large_table(spark):
    # The payload keeps Spark from sharing one shuffle between uses of the rows.
    df = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 41)).alias("g"),
        F.col("id").cast("string").alias("id"), (F.hash("id") % 1000).alias("v"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    order = [F.desc("v"), F.asc("id")]
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    got = rank_all_within(df, "g", order)
    assert got.count() == 400_000
    assert got.exceptAll(want).count() == 0


def test_top_k_within(spark):
    df = spark.createDataFrame(_rows(), "g string, id string, v int")
    order = [F.desc("v"), F.asc("id")]
    want = {k: r for k, r in _brute(df, order).items() if r <= 3}
    got = {(r.g, r.id): r.rank for r in top_k_within(df, ["g"], order, 3).collect()}
    assert got == want
    top = top_k_within(df, [], order, 5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]

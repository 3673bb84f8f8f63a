"""Exact duplicates, kept up by a stream with lasting keyed state.

Arriving documents are reduced to a digest of their text, their id and the
place of their content. A streaming aggregation keyed by digest holds, on disk
and without expiry, the least document id seen, where that document's content
lies, and how often the digest occurred. Equal digests alone are not trusted:
the texts of documents that hit a known digest are read again and grouped by
their full bytes. Copies are put together before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.id_filter import perhaps_among
from channelhouse.session import new_work_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def follow_digests(spark: SparkSession, arrivals: str, state: str, schema: str) -> DataFrame:
    """Take in all digests that have landed in ``arrivals`` since the last call.

    ``state`` holds the stream's checkpoint, with the keyed state, and its
    output. Calling again after more files have landed, or after a failure,
    carries on from there. Returns digest, keep_id, content_at and copies.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Many partitions hold little state each; preallocated files would dwarf it.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # State is closed after each task; else executors keep all of it open after the stream has ended.
    session.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    first = F.min(F.struct("doc_id", "content_at"))
    seen = (session.readStream.schema(schema).parquet(arrivals)
            .groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("copies")))

    def put(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/changes/batch={batch}")

    (seen.writeStream.outputMode("update").foreachBatch(put)
     .option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    changes = spark.read.schema(seen.schema).parquet(f"{state}/changes/batch=*")
    # Over time a digest's least id only falls and its count only grows.
    return changes.groupBy("digest").agg(
        F.min("first").alias("first"), F.max("copies").alias("copies")).select(
        "digest", F.col("first.doc_id").alias("keep_id"),
        F.col("first.content_at").alias("content_at"), "copies")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Mark every document but the first of each set of equal texts.

    ``docs`` has doc_id and text. Texts are equal if they are the same bytes
    once each run of ASCII white space is one space; null counts as empty. The
    row with the least doc_id stays. Returns one row for each input row: doc_id,
    keep_id, group_size, kept and text_sha256. Null ids come last: such a row
    stays only if no copy has an id. Rows that repeat both id and text are
    marked alike. ``digest`` may be any function of the text; a weak one costs
    time but doesn't change the result.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact-duplicates")
    # A null id sorts after all others as the largest long.
    last = F.lit(2**63 - 1)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), "text")

    def reduced(some: DataFrame) -> DataFrame:
        text = F.col("same")
        return some.withColumn("same", normalised(F.col("text"))).select(
            "doc_id", digest(text).alias("digest"), sha256(text).alias("text_sha256"),
            F.xxhash64(text).alias("check"), F.col("doc_id").alias("content_at"), text)

    landing = reduced(docs).drop("same")
    landing.write.parquet(f"{folder}/landed")
    landed = spark.read.schema(landing.schema).parquet(f"{folder}/landed")
    retained = follow_digests(spark, f"{folder}/landed", f"{folder}/state", landed.schema)
    hits = landed.join(retained.where("copies > 1"), "digest", "left_semi")

    # Texts are told apart by all their bytes; a group is then named by its hashes.
    name = ["digest", "text_sha256", "check"]
    groups = (reduced(perhaps_among(docs, hits)).groupBy(*name, "same")
              .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).drop("same"))
    keep = F.coalesce("first", "doc_id")
    return landed.join(groups, name, "left").select(
        F.when(F.col("doc_id") < last, F.col("doc_id")).alias("doc_id"),
        F.when(keep < last, keep).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), "text_sha256")

"""Deal documents into shards through fixed virtual slots.

A document belongs to one of a fixed number of slots for good, by a hash of its
id. Only a small table says which shard holds each slot. Rebalancing edits that
table: it moves as few bytes as needed from full shards to others, and every
edit is kept as a new version, so a reader can tell where a slot was before.

The slot table has as many rows as there are slots, whatever the size of the
data; everything that touches documents is plain DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelhouse.session import new_work_dir

SLOTS = 4096
# Bytes counted for each document on top of its text.
ROW_BYTES = 8


def slot_of(doc_id: Column, slots: int = SLOTS) -> Column:
    """The slot of a document; it never changes. Null ids share one slot."""
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, UTF-8 size with row overhead, checksum of the text, virtual slot."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(F.col("doc_id"), slots).alias("virtual_slot"))


def slot_loads(sized: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, empty ones included."""
    every = sized.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    found = sized.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return every.join(found, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0: slots dealt to shards in turn, before any size is known."""
    slot = F.col("id").cast("int")
    return spark.range(slots).select(
        slot.alias("virtual_slot"), F.pmod(slot, F.lit(shards)).alias("shard"),
        F.lit(0).alias("version"))


def rebalanced(current: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of the slot table, with near-equal bytes in each shard.

    Each shard keeps its largest slots as long as they fit into an equal share
    of all bytes. The slots left over, and those of shards that no longer
    exist, go one by one, largest first, to the shard with the least bytes.
    """
    in_shard = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    seen = (current.join(loads, "virtual_slot")
            .withColumn("share", share)
            .withColumn("held", F.sum("bytes").over(in_shard))
            .withColumn("stays", (F.col("held") <= F.col("share")) & (F.col("shard") < shards)))
    entry = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "shard", "stays", "version")
    table = seen.agg(F.array_sort(F.collect_list(entry)).alias("slots"))
    kept = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.filter("slots", lambda e: e["stays"] & (e["shard"] == s)),
        F.lit(0).cast("long"), lambda total, e: total - e["order"]))
    table = table.withColumn("kept", kept).withColumn(
        "moving", F.filter("slots", lambda e: ~e["stays"]))

    def place(state: Column, e: Column) -> Column:
        target = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, s: F.when(
                s == target, load - e["order"]).otherwise(load)).alias("loads"),
            F.concat(state["targets"], F.array(target)).alias("targets"))

    start = F.struct(F.col("kept").alias("loads"), F.array().cast("array<int>").alias("targets"))
    targets = F.aggregate("moving", start, place, lambda state: state["targets"])
    moved = F.transform(F.arrays_zip(F.col("moving").alias("e"), targets.alias("t")),
                        lambda m: F.struct(m["e"]["virtual_slot"].alias("virtual_slot"),
                                           m["t"].alias("shard"),
                                           (m["e"]["version"] + 1).alias("version")))
    stayed = F.transform(F.filter("slots", lambda e: e["stays"]), lambda e: F.struct(
        e["virtual_slot"].alias("virtual_slot"), e["shard"].alias("shard"),
        (e["version"] + 1).alias("version")))
    return table.select(F.inline(F.concat(stayed, moved)))


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of the slot table and read it back; a version never changes."""
    path = f"{folder}/version={version}"
    slot_map.write.parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def sharded(docs: DataFrame, shards: int, slots: int = SLOTS, folder: str | None = None) -> DataFrame:
    """Put every document into a shard so that the shards' bytes are near equal.

    ``docs`` has doc_id and text; a null text counts as empty. ``folder`` takes
    versions 0 and 1 of the slot table (default: a new work folder). Returns one
    row for each input row: doc_id, size, text_crc32, virtual_slot, shard,
    position (from 0 without gaps within the shard) and version. An empty table
    gives no rows. Repeated rows are placed side by side in one shard.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "slot-map")
    sized = sizes(docs, slots)
    loads = slot_loads(sized, slots)
    dealt = store_map(first_map(spark, shards, slots), folder, 0)
    # The loads are kept beside the map: the positions below need the same counts.
    loads.write.parquet(f"{folder}/loads")
    loads = spark.read.schema(loads.schema).parquet(f"{folder}/loads")
    slot_map = store_map(rebalanced(dealt, loads, shards), folder, 1)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slot_map.join(loads, "virtual_slot").select(
        "virtual_slot", "shard", "version",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # The slot table is broadcast: it has one row for each slot, a fixed number.
    return (sized.withColumn("place", F.row_number().over(in_slot))
            .join(F.broadcast(offsets), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("before") + F.col("place") - 1).alias("position"), "version"))

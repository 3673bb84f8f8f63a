"""Landed pages and exported documents from JSON Lines, the form in which their sources give them.

Every line is read with the table's declared schema. A line that is cut short, or
doesn't fit the schema, is set apart with its full text instead of being
half read or failing the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse import schemas
from channelhouse.sources.tables import read_table, table_path

SCHEMAS = {**schemas.PAGE_SCHEMAS, "channel_docs": schemas.CHANNEL_DOCS}
BROKEN = "broken_lines"
_MARK = "_broken"
# Nearly all that is loaded is text, which this makes much smaller than the default does.
PACKED = {"compression": "zstd"}


def parsed(lines: DataFrame, schema: str) -> DataFrame:
    """Each line (column value) with its ``row``, and whether it is ``broken``; blank lines are left out."""
    row = F.from_json("value", f"{schema}, {_MARK} STRING",
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _MARK})
    return (lines.where(F.trim("value") != "").withColumn("row", row)
            .select("value", "row", (F.col("row").isNull() | F.col(f"row.{_MARK}").isNotNull()).alias("broken")))


def load_json_lines(spark: SparkSession, files: dict[str, str], tables_dir: str) -> None:
    """Write the lines of each table's files as ``<tables_dir>/<name>.parquet``.

    ``files`` maps table names to paths. Broken lines of all tables go to
    ``broken_lines`` beside them (table_name, line).
    """
    broken = []
    for name, path in files.items():
        lines = parsed(spark.read.text(path), SCHEMAS[name])
        lines.where("not broken").select("row.*").drop(_MARK).write.options(**PACKED).parquet(
            table_path(tables_dir, name))
        broken.append(lines.where("broken").select(F.lit(name).alias("table_name"), F.col("value").alias("line")))
    reduce(DataFrame.unionAll, broken).write.options(**PACKED).parquet(table_path(tables_dir, BROKEN))


def loaded_lines(spark: SparkSession, names: list[str], tables_dir: str) -> DataFrame:
    """Lines and items loaded by table, channel and harvest, and each table's broken lines (null channel)."""
    broken = spark.read.parquet(table_path(tables_dir, BROKEN))
    parts = []
    for name in names:
        table = read_table(spark, tables_dir, name)
        sections = ["videos_details", "comment_details"] if name == "channel_docs" else ["items"]
        items = sum(F.coalesce(F.size(section), F.lit(0)) for section in sections)
        at = F.lit(None).cast("timestamp") if name == "channel_docs" else F.col("harvested_at")
        parts.append(table.groupBy("channel_id", at.alias("harvested_at")).agg(
            F.count(F.lit(1)).alias("line_count"), F.sum(items).cast("bigint").alias("item_count")))
        nothing = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
        parts.append(broken.where(F.col("table_name") == name).agg(F.count(F.lit(1)).alias("line_count")).select(
            nothing[0].alias("channel_id"), nothing[1].alias("harvested_at"), "line_count",
            F.lit(0).cast("bigint").alias("item_count")))
        parts[-2:] = [part.select(F.lit(name).alias("table_name"), "*") for part in parts[-2:]]
    return reduce(DataFrame.unionAll, parts)

"""Reading the input tables of one folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelhouse import schemas
from channelhouse.session import prepare

_DECLARED = {
    **schemas.PAGE_SCHEMAS,
    "channel_docs": schemas.CHANNEL_DOCS,
    "channel_requests": schemas.CHANNEL_REQUESTS,
    "lexicon": schemas.LEXICON,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    Nested schemas are declared rather than inferred, so a projection of a few
    fields reaches the Parquet reader and only those leaves are read.
    """
    prepare(spark)
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def read_pages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Landed pages, identical re-deliveries counted once."""
    return read_table(spark, tables_dir, name).dropDuplicates()

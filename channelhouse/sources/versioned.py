"""Versioned Parquet tables published all-or-nothing.

Plain Parquet has no transactional replace, so a set of tables is written into a
new version folder, and only after every table is written is the version appended
to a commit log, itself a small Parquet table. Readers go by the log, so they never
see a half-written version or a mix of old and new tables; a failed write
leaves the previous version current. This assumes a single writer per root.

A version may hold only the rows of changed channels of a table, with the ids whose
older rows they replace. Untouched rows are then not written again; readers
leave out replaced rows. The next whole version of a table makes older ones unneeded.
"""

from __future__ import annotations

import time
import uuid
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_commits"
WRITERS = 4


class NoVersion(LookupError):
    """The root has no committed version."""


class Held(NamedTuple):
    """What one version has of a table; ``replaced`` lies where the ids of changed channels are, if not whole."""

    path: str
    replaced: str | None


class Version:
    """A new version folder; its tables count once it is committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.path = f"{self.root}/{self.name}"
        self.entries: list[str] = []

    def write(self, name: str, df: DataFrame, replaced: str | None = None) -> DataFrame:
        """Write a table and read it back.

        ``replaced`` names a table written before with the channel_id of all
        channels whose older rows these ones replace.
        """
        path = f"{self.path}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self.entries.append(name if replaced is None else f"{name}/{replaced}")
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: dict[str, DataFrame], replaced: str | None = None) -> None:
        """Write several tables at a time, as small ones don't fill a cluster."""
        with ThreadPool(WRITERS) as pool:
            pool.starmap(self.write, [(name, df, replaced) for name, df in tables.items()])

    def commit(self) -> str:
        entry = self.spark.createDataFrame([(self.name, ",".join(sorted(self.entries)))],
                                           "version STRING, tables STRING")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{LOG}")
        return self.path


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write every table as a whole into a new version folder, then commit it. Returns its path."""
    version = Version(spark, root)
    version.write_all(tables)
    return version.commit()


def _commits(spark: SparkSession, root: str) -> list:
    """The logged versions, oldest first: one short row for each."""
    try:
        log = spark.read.schema("version STRING, tables STRING").parquet(
            f"{root.rstrip('/')}/{LOG}")
        return sorted(log.collect())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise


def history(spark: SparkSession, root: str) -> list[dict[str, Held]]:
    """The tables of every committed version, oldest first."""
    found = []
    for commit in _commits(spark, root):
        folder = f"{root.rstrip('/')}/{commit.version}"
        parts = (entry.partition("/") for entry in commit.tables.split(","))
        found.append({name: Held(f"{folder}/{name}", ids and f"{folder}/{ids}" or None) for name, _, ids in parts})
    return found


def current_version(spark: SparkSession, root: str) -> str:
    """Path of the newest committed version under ``root``."""
    commits = _commits(spark, root)
    if not commits:
        raise NoVersion(root)
    return f"{root.rstrip('/')}/{commits[-1].version}"


def read_current(spark: SparkSession, root: str, name: str, schema: str | None = None,
                 ) -> DataFrame:
    """One table as the newest version that has it wrote it."""
    held = [version[name] for version in history(spark, root) if name in version]
    if not held:
        raise NoVersion(f"{root}: {name}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(held[-1].path)


def read_merged(spark: SparkSession, root: str, name: str, key: str = "channel_id",
                versions: list[dict[str, Held]] | None = None) -> DataFrame:
    """One table as its newest whole version holds it, with all later changes.

    ``key`` names the column that holds the id of the channel a row belongs to.
    ``versions`` is the history, if it is known already.
    """
    held = [version[name] for version in versions or history(spark, root) if name in version]
    whole = [at for at, table in enumerate(held) if table.replaced is None]
    if not whole:
        raise NoVersion(f"{root}: {name}")
    base, changes = spark.read.parquet(held[whole[-1]].path), held[whole[-1] + 1:]
    if not changes:
        return base
    rows, replaced = base.withColumn("_at", F.lit(0)), None
    for at, change in enumerate(changes, 1):
        rows = rows.unionByName(spark.read.schema(base.schema).parquet(change.path).withColumn("_at", F.lit(at)))
        ids = spark.read.schema("channel_id STRING").parquet(change.replaced).withColumn("_since", F.lit(at))
        replaced = ids if replaced is None else replaced.unionByName(ids)
    last = replaced.groupBy(F.col("channel_id").alias("_id")).agg(F.max("_since").alias("_since"))
    return (rows.join(last, F.col(key) == F.col("_id"), "left")
            .where(F.col("_since").isNull() | (F.col("_at") >= F.col("_since")))
            .select(*base.columns))

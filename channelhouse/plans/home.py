"""The folder where the channel store and its warehouse last from run to run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse import schemas
from channelhouse.operators import store as S
from channelhouse.operators import warehouse as W
from channelhouse.operators.harvest import HARVEST
from channelhouse.sources.tables import read_table
from channelhouse.sources.versioned import Held, Version, history, read_current, read_merged

DOCS, HARVESTS, REPLACED = "channel_docs", "loaded_harvests", "replaced_channels"
LOADED = "channel_id STRING, harvested_at TIMESTAMP, content DECIMAL(38,0)"
# Reads merge all changes since the last whole version, so there are at most this many.
MOST_CHANGES = 12


class ChannelHome:
    """A store of channel documents and the warehouse tables made from it.

    All tables share one commit log, so store and warehouse change together or
    not at all. The first change copies ``exported`` documents into the store,
    which needs them no more. Changes write only the documents and rows of
    changed channels, and now and then all tables are written whole again.

    The warehouse exists from its first rebuild on and then follows the store. A
    repeated or null key keeps it as it is; the next change without one brings
    it up to date.
    """

    def __init__(self, spark: SparkSession, folder: str, exported: DataFrame | None = None):
        self.spark, self.exported, self.root = spark, exported, f"{folder}/channels"

    @classmethod
    def opened(cls, spark: SparkSession, folder: str, tables_dir: str) -> ChannelHome:
        """The home in ``folder``; one without a store starts with the documents of ``tables_dir``."""
        started = any(DOCS in version for version in history(spark, f"{folder}/channels"))
        return cls(spark, folder, None if started else read_table(spark, tables_dir, DOCS))

    def _has(self, name: str) -> bool:
        return any(name in version for version in history(self.spark, self.root))

    def has_warehouse(self) -> bool:
        return self._has("channels")

    def store(self) -> DataFrame:
        if self.exported is not None and not self._has(DOCS):
            return self.exported
        return read_merged(self.spark, self.root, DOCS)

    def table(self, name: str) -> DataFrame:
        """A warehouse table; document_id is the channel whose document holds the row."""
        return read_merged(self.spark, self.root, name, "document_id")

    def warehouse(self, reading: str = "iso") -> W.Published:
        """The warehouse tables for reports and statements; built first if there are none."""
        if not self.has_warehouse():
            self.rebuild_warehouse()
        return W.Published({name: self.table(name) for name in W.TABLES}, reading)

    def set_aside(self) -> DataFrame:
        """Harvests that the last run rejected, with the reason."""
        return read_current(self.spark, self.root, "rejected_harvests")

    def changed_since_load(self, harvests: DataFrame) -> DataFrame:
        """Harvests other than those that the stored documents came from; pages that landed since count."""
        versions = history(self.spark, self.root)
        if not any(HARVESTS in version for version in versions):
            return harvests
        loaded = read_merged(self.spark, self.root, HARVESTS, versions=versions)
        return harvests.join(loaded, [*HARVEST, "content"], "left_anti")

    def _begin(self) -> list[dict[str, Held]]:
        """The history, which begins with a copy of the exported documents."""
        versions = history(self.spark, self.root)
        if any(DOCS in version for version in versions):
            return versions
        version = Version(self.spark, self.root)
        version.write_all({DOCS: self.exported.select(*schemas.struct_type(schemas.CHANNEL_DOCS).names),
                           HARVESTS: self.spark.createDataFrame([], LOADED)})
        version.commit()
        return history(self.spark, self.root)

    def _behind(self, versions: list[dict[str, Held]]) -> DataFrame | None:
        """Ids of channels whose documents changed without their warehouse rows."""
        # Rows changed on their own don't bring the tables up to date.
        last = max(at for at, version in enumerate(versions) if "channels" in version
                   and (DOCS in version or version["channels"].replaced is None))
        ids = [version[DOCS].replaced for version in versions[last + 1:] if DOCS in version and version[DOCS].replaced]
        read = self.spark.read.schema("channel_id STRING")
        return reduce(DataFrame.unionAll, [read.parquet(path) for path in ids]).distinct() if ids else None

    def change(self, fresh: DataFrame, replaced: DataFrame, harvests: DataFrame | None = None,
               strict: bool = True, beside: dict[str, DataFrame] | None = None) -> bool:
        """Replace the documents of the ``replaced`` channel ids by ``fresh`` ones, and their warehouse rows.

        ``harvests`` says which harvest each fresh document comes from, and
        ``beside`` holds tables to be published with the change. If a declared key of
        the outcome repeats or is null, a ``strict`` change fails and publishes nothing;
        another one goes to the store alone and returns False.
        """
        versions = self._begin()
        before = read_merged(self.spark, self.root, DOCS, versions=versions)
        version = Version(self.spark, self.root)
        ids = version.write(REPLACED, replaced.select("channel_id").distinct())
        docs = version.write(DOCS, fresh.select(*before.columns), REPLACED)
        loaded = self.spark.createDataFrame([], LOADED) if harvests is None else harvests.select(*HARVEST, "content")
        version.write_all({HARVESTS: loaded}, REPLACED)
        kept = True
        if any("channels" in earlier for earlier in versions):
            merged = S.replace_channels(before, docs, ids)
            try:
                W.check_keys_of(merged)
            except W.KeyViolation:
                if strict:
                    raise
                kept = False
            else:
                behind = self._behind(versions)
                rows_of, theirs = docs, REPLACED
                if behind is not None:
                    theirs = "replaced_rows"
                    every = version.write(theirs, ids.unionAll(behind).distinct())
                    rows_of = merged.join(every, "channel_id", "left_semi")
                version.write_all(W.keyed_tables(rows_of), theirs)
        version.write_all(beside or {})
        version.commit()
        held = [earlier[DOCS].replaced for earlier in versions if DOCS in earlier]
        if len(held) - max(at for at, path in enumerate(held) if path is None) >= MOST_CHANGES:
            self.write_whole()
        return kept

    def change_all(self, fresh: DataFrame, replaced: DataFrame, **given) -> None:
        """A strict change of the store and the warehouse, which is built first if there is none."""
        if not self.has_warehouse():
            self.rebuild_warehouse()
        self.change(fresh, replaced, **given)

    def publish_beside(self, tables: dict[str, DataFrame]) -> None:
        """Publish tables of a run that changes no channel."""
        version = Version(self.spark, self.root)
        version.write_all(tables)
        version.commit()

    def change_rows(self, tables: dict[str, DataFrame], documents: DataFrame) -> None:
        """Replace the warehouse rows of some documents (channel_id) until their next change or rebuild."""
        version = Version(self.spark, self.root)
        version.write(REPLACED, documents.select("channel_id").distinct())
        version.write_all(tables, REPLACED)
        version.commit()

    def rebuild_warehouse(self) -> None:
        """Write all three tables anew; on a repeated key the earlier ones stay."""
        self._begin()
        docs = self.store()
        W.check_keys_of(docs)
        self.publish_beside(W.keyed_tables(docs))

    def write_whole(self) -> None:
        """Write every table whole, so that readers have no changes to merge."""
        versions = history(self.spark, self.root)
        tables = {name: read_merged(self.spark, self.root, name, versions=versions) for name in (DOCS, HARVESTS)}
        if any("channels" in version for version in versions) and self._behind(versions) is None:
            tables |= {name: W.laid_out(name, self.table(name)) for name in W.TABLES}
        self.publish_beside(tables)

"""Flattening stored channel documents into the typed warehouse tables.

``channels``, ``videos`` and ``comments`` are one ``inline`` of one document
section each: narrow, and the Parquet reader only touches the section that is
unnested. Counters and times are typed here, once; both duration readings are
stored so that length filters are plain column predicates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions import api_time, counter, iso_seconds, legacy_seconds

CHANNEL_COLUMNS = [
    "channel_id", "channel_name", "subscription_count", "channel_views", "total_videos",
    "channel_description", "playlist_id", "profile_picture", "joined_at", "youtube_link"]
VIDEO_COLUMNS = [
    "video_id", "channel_name", "channel_id", "title", "thumbnail", "description",
    "published_date", "duration", "views", "likes", "comments", "favorite_count",
    "definition", "caption_status", "duration_seconds", "duration_seconds_legacy"]
COMMENT_COLUMNS = [
    "channel_id", "comment_id", "video_id", "comment_text", "comment_author",
    "comment_published_date"]


# Output column -> (stored field it comes from, typing applied).
_CHANNEL_SOURCES = {
    "channel_id": ("channel_id", None),
    "channel_name": ("channel_name", None),
    "subscription_count": ("subscription_count", counter),
    "channel_views": ("channel_views", counter),
    "total_videos": ("Total_Videos", counter),
    "channel_description": ("channel_description", None),
    "playlist_id": ("playlist_id", None),
    "profile_picture": ("profile_picture", None),
    "joined_at": ("joined_at", api_time),
    "youtube_link": ("youtube_link", None),
}
_VIDEO_SOURCES = {
    "video_id": ("Video_Id", None),
    "channel_name": ("Channel_Name", None),
    "channel_id": ("Channel_Id", None),
    "title": ("Title", None),
    "thumbnail": ("Thumbnail", None),
    "description": ("Description", None),
    "published_date": ("Published_Date", api_time),
    "duration": ("Duration", None),
    "views": ("Views", counter),
    "likes": ("Likes", counter),
    "comments": ("Comments", counter),
    "favorite_count": ("Favorite_Count", counter),
    "definition": ("Definition", None),
    "caption_status": ("Caption_Status", None),
    "duration_seconds": ("Duration", iso_seconds),
    "duration_seconds_legacy": ("Duration", legacy_seconds),
}
_COMMENT_SOURCES = {
    "channel_id": ("Channel_ID", None),
    "comment_id": ("Comment_ID", None),
    "video_id": ("Video_ID", None),
    "comment_text": ("Comment_Text", None),
    "comment_author": ("Comment_Author", None),
    "comment_published_date": ("Comment_Published_Date", api_time),
}


def _flatten(docs: DataFrame, section: str, sources: dict, order: list[str],
             columns: list[str] | None, keyed: bool = False) -> DataFrame:
    """Unnest one document section into typed columns.

    With ``keyed``, document_id comes first: the channel whose document holds the row.

    Only the stored fields behind the requested columns are zipped out of the
    section, so the Parquet scan reads just those leaves; long descriptions and
    comment texts are skipped when a report does not need them.
    """
    wanted = [c for c in order if columns is None or c in columns]
    missing = set(columns or []) - set(order)
    if missing:
        raise ValueError(f"unknown {section} columns: {sorted(missing)}")
    fields = list(dict.fromkeys(sources[c][0] for c in wanted))
    zipped = F.arrays_zip(*[F.col(section)[f].alias(f) for f in fields])
    document = [F.col("channel_id").alias("document_id")] if keyed else []
    e = docs.select(*document, F.inline(zipped))
    out = [F.col("document_id")] if keyed else []
    for c in wanted:
        field, typing = sources[c]
        value = F.col(field) if typing is None else typing(F.col(field))
        out.append(value.alias(c))
    return e.select(*out)


def flatten_channels(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per channel entry of every document row."""
    return _flatten(docs, "channel_details", _CHANNEL_SOURCES, CHANNEL_COLUMNS, columns)


def flatten_videos(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per video entry, with both duration readings in seconds."""
    return _flatten(docs, "videos_details", _VIDEO_SOURCES, VIDEO_COLUMNS, columns)


def flatten_comments(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per comment entry; repeated comments all stay."""
    return _flatten(docs, "comment_details", _COMMENT_SOURCES, COMMENT_COLUMNS, columns)


_FLATTEN = {"channels": flatten_channels, "videos": flatten_videos, "comments": flatten_comments}


class Tables(ABC):
    """The three typed tables, as reports ask for them.

    ``videos("video_id", "views")`` reads only what those columns need;
    without arguments the full table is returned. ``reading`` says what
    duration_seconds means: ``iso``, or ``legacy`` for the earlier reading.
    """

    reading: str

    @abstractmethod
    def _read(self, name: str, columns: list[str]) -> DataFrame:
        """Some columns of a table."""

    @abstractmethod
    def of_channel(self, channel_id: str) -> Tables:
        """The tables of one channel's documents."""

    def channels(self, *columns: str) -> DataFrame:
        return self._read("channels", list(columns) or CHANNEL_COLUMNS)

    def videos(self, *columns: str) -> DataFrame:
        names = list(columns) or VIDEO_COLUMNS
        if self.reading == "iso":
            return self._read("videos", names)
        stored = ["duration_seconds_legacy" if name == "duration_seconds" else name for name in names]
        held = self._read("videos", list(dict.fromkeys(stored)))
        return held.select(*[F.col(column).alias(name) for column, name in zip(stored, names)])

    def comments(self, *columns: str) -> DataFrame:
        return self._read("comments", list(columns) or COMMENT_COLUMNS)

    def table(self, name: str) -> DataFrame:
        return {"channels": self.channels, "videos": self.videos,
                "comments": self.comments}[name]()


@dataclass(frozen=True)
class Warehouse(Tables):
    """The tables of a store, flattened lazily on demand."""

    docs: DataFrame
    reading: str = "iso"

    def _read(self, name: str, columns: list[str]) -> DataFrame:
        return _FLATTEN[name](self.docs, columns)

    def of_channel(self, channel_id: str) -> Warehouse:
        return Warehouse(self.docs.filter(F.col("channel_id") == channel_id), self.reading)


@dataclass(frozen=True)
class Published(Tables):
    """The written tables of a warehouse, by name; rows carry the document_id they come from."""

    tables: dict[str, DataFrame]
    reading: str = "iso"

    def _read(self, name: str, columns: list[str]) -> DataFrame:
        return self.tables[name].select(*columns)

    def of_channel(self, channel_id: str) -> Published:
        of = F.col("document_id") == channel_id
        return Published({name: table.filter(of) for name, table in self.tables.items()}, self.reading)


def key_violations(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Repeated or null declared keys: channel_id of channels, video_id of videos.

    One row per (table_name, key_value) occurring more than once or null. A
    partial count per key is combined before the shuffle, so a hot key costs
    one row per map task.
    """
    def bad(df: DataFrame, table: str, key: str) -> DataFrame:
        return (df.groupBy(F.col(key).alias("key_value")).count()
                .filter((F.col("count") > 1) | F.col("key_value").isNull())
                .select(F.lit(table).alias("table_name"), "key_value",
                        F.col("count").alias("occurrences")))
    return bad(channels, "channels", "channel_id").unionByName(
        bad(videos, "videos", "video_id"))


class KeyViolation(ValueError):
    """A declared key repeats or is null; nothing was written."""


def check_keys(channels: DataFrame, videos: DataFrame) -> None:
    """Raise ``KeyViolation`` when a declared key repeats or is null."""
    found = key_violations(channels, videos).limit(5).collect()
    if found:
        listed = ", ".join(f"{r.table_name}.{r.key_value!r} x{r.occurrences}" for r in found)
        raise KeyViolation(f"declared key violated: {listed}")


def check_keys_of(docs: DataFrame) -> None:
    """Raise ``KeyViolation`` when a declared key repeats or is null in the tables of a store."""
    wh = Warehouse(docs)
    check_keys(wh.channels("channel_id"), wh.videos("video_id"))


_SECTIONS = {"channels": ("channel_details", _CHANNEL_SOURCES, CHANNEL_COLUMNS),
             "videos": ("videos_details", _VIDEO_SOURCES, VIDEO_COLUMNS),
             "comments": ("comment_details", _COMMENT_SOURCES, COMMENT_COLUMNS)}
TABLES = list(_SECTIONS)


def build_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The three typed tables of a store, after checking the declared keys."""
    check_keys_of(docs)
    return {name: Warehouse(docs).table(name) for name in TABLES}


def laid_out(name: str, table: DataFrame) -> DataFrame:
    """A keyed table sorted for writing, so that readers can pass over other channels and videos."""
    return table.sortWithinPartitions("document_id", *([] if name == "channels" else ["video_id"]))


def keyed_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The three typed tables, each row with the document_id it comes from; keys unchecked."""
    return {name: laid_out(name, _flatten(docs, *section, None, keyed=True))
            for name, section in _SECTIONS.items()}


def conversion_losses(docs: DataFrame) -> DataFrame:
    """For each typed column, how many stored values were read, and how many of them typing turned into null.

    Counts every entry, also of tables whose keys would refuse the load.
    """
    parts = []
    for name, (section, sources, order) in _SECTIONS.items():
        typed = {column: sources[column] for column in order if sources[column][1]}
        fields = list(dict.fromkeys(field for field, _ in typed.values()))
        entries = docs.select(F.inline(F.arrays_zip(*[F.col(section)[f].alias(f) for f in fields])))
        counts = entries.agg(*[
            F.struct(F.count(field).alias("values_read"),
                     F.count_if(F.col(field).isNotNull() & typing(F.col(field)).isNull()).alias("became_null"))
            .alias(column) for column, (field, typing) in typed.items()])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), f"{column}.values_read",
                     f"{column}.became_null") for column in typed]))))
    return reduce(DataFrame.unionAll, parts)

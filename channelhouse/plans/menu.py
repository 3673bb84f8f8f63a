"""Every answer that the fixed menu can give, published together.

A dashboard reads these tables instead of running reports: where a user chooses a
month or a year, it is a column to filter by. Reports that depend on video lengths
exist in both duration readings. All are written as one version, so a reader
never mixes reports of two runs, and a failed run leaves the previous ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.operators import reports as R
from channelhouse.operators.warehouse import Tables
from channelhouse.plans import reports as P
from channelhouse.plans.home import ChannelHome
from channelhouse.session import new_work_dir
from channelhouse.sources.versioned import publish, read_current

READINGS = ["iso", "legacy"]
# The same in both readings, as no length matters.
WITHOUT_LENGTHS = {
    "channel_directory": P.channel_directory,
    "channel_stats": P.channel_stats,
    "top_videos_by_views_and_likes": P.top_videos_by_views_and_likes,
    "low_view_videos": P.low_view_videos,
    "most_discussed_videos": P.most_discussed_videos,
}
BY_LENGTH = {
    "videos_in_month": lambda spark, tables: R.videos_by_month(tables.videos()),
    "long_videos_in_year": lambda spark, tables: R.long_videos_by_year(tables.videos()),
    "channel_short_videos": P.channel_short_videos,
    "channel_long_videos": P.channel_long_videos,
    "top_long_by_views": P.top_long_by_views,
    "top_long_by_likes": P.top_long_by_likes,
    "top_long_by_comments": P.top_long_by_comments,
    "avg_duration_by_channel": P.avg_duration_by_channel,
    "top_shorts_by_views": P.top_shorts_by_views,
    "top_shorts_by_likes": P.top_shorts_by_likes,
    "top_shorts_by_comments": P.top_shorts_by_comments,
    "monthly_shorts_by_channel": P.monthly_shorts_by_channel,
    "shorts_total_by_channel": P.shorts_total_by_channel,
}


def _root(folder: str) -> str:
    return f"{folder}/menu_reports"


def menu_reports(spark: SparkSession, readings: dict[str, Tables]) -> dict[str, DataFrame]:
    """All reports by table name, ``<report>_<reading>``, over the warehouse in each reading."""
    found = {f"{name}_iso": report(spark, readings["iso"]) for name, report in WITHOUT_LENGTHS.items()}
    return found | {f"{name}_{reading}": report(spark, readings[reading])
                    for reading in READINGS for name, report in BY_LENGTH.items()}


def published_report(spark: SparkSession, home: str, report: str, reading: str = "iso") -> DataFrame:
    """A report as the last ``publish_menu_reports`` left it."""
    return read_current(spark, _root(home), f"{report}_{reading}")


def publish_menu_reports(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Write the report behind every menu question, for all channels, months and years.

    Works on the warehouse in ``home``, which is built if there is none. Returns
    each report's number of rows by reading.
    """
    folder = home or new_work_dir(spark, "menu_reports")
    place = ChannelHome.opened(spark, folder, tables_dir)
    names = publish(spark, _root(folder), menu_reports(spark, {r: place.warehouse(r) for r in READINGS}))
    counts = [spark.read.parquet(f"{names}/{name}_{reading}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("report"), F.lit(reading).alias("reading"), "row_count")
        for reading in READINGS for name in (*(WITHOUT_LENGTHS if reading == "iso" else ()), *BY_LENGTH)]
    return reduce(DataFrame.unionAll, counts)

"""Report jobs over the warehouse of a table folder.

Each job takes ``(spark, tables_dir)``: the folder holds ``channel_docs`` (and
``lexicon`` for sentiment). The warehouse tables are flattened lazily from the
documents, asking only for the columns the report reads. With a ``channel_id``
a report reads only that channel's documents, before anything is ranked; the
filter reaches the Parquet scan.

Reports without sentiment also take tables in place of the folder: a published
warehouse (``ChannelHome.warehouse``), or documents in the legacy duration reading
(``Warehouse(docs, "legacy")``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelhouse.operators import reports as R
from channelhouse.operators.sentiment import with_sentiment
from channelhouse.operators.warehouse import Tables, Warehouse
from channelhouse.sources.tables import read_table

# What the fixed menu questions ask for unless the caller chooses.
LONG_VIDEO_YEAR = 2024
MONTH_OF_LIST = 5
YEAR_OF_LIST = 2025


def warehouse(spark: SparkSession, tables_dir: str | Tables, channel_id: str | None = None) -> Tables:
    """The typed tables of all stored documents, or of one channel's."""
    tables = tables_dir if isinstance(tables_dir, Tables) else Warehouse(
        read_table(spark, tables_dir, "channel_docs"))
    return tables if channel_id is None else tables.of_channel(channel_id)


def scored_comments(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Warehouse comments with polarity and label, without their text."""
    wh = warehouse(spark, tables_dir)
    keep = list(dict.fromkeys(["channel_id", "video_id", *extra]))
    return with_sentiment(wh.comments(*keep, "comment_text"), read_table(spark, tables_dir, "lexicon"),
                          keep=keep)


# ---------------------------------------------------------------- per-video columns

def duration_seconds(spark: SparkSession, tables_dir: str,
                     channel_id: str | None = None) -> DataFrame:
    v = warehouse(spark, tables_dir, channel_id).videos(
        "video_id", "duration", "duration_seconds", "duration_seconds_legacy")
    return R.duration_seconds_table(v)


def duration_minutes(spark: SparkSession, tables_dir: str,
                     channel_id: str | None = None) -> DataFrame:
    return R.duration_minutes_table(warehouse(spark, tables_dir, channel_id).videos("video_id", "duration"))


def length_class(spark: SparkSession, tables_dir: str,
                 channel_id: str | None = None) -> DataFrame:
    v = warehouse(spark, tables_dir, channel_id).videos(
        "video_id", "duration_seconds", "duration_seconds_legacy")
    return R.length_class_table(v)


def publish_calendar(spark: SparkSession, tables_dir: str,
                     channel_id: str | None = None) -> DataFrame:
    return R.publish_calendar(warehouse(spark, tables_dir, channel_id).videos("video_id", "published_date"))


def compact_counts(spark: SparkSession, tables_dir: str,
                   channel_id: str | None = None) -> DataFrame:
    v = warehouse(spark, tables_dir, channel_id).videos("video_id", "views", "likes", "comments")
    return R.compact_counts(v)


# ---------------------------------------------------------------- channel views

def channel_profile(spark: SparkSession, tables_dir: str,
                    channel_id: str | None = None) -> DataFrame:
    return R.channel_profile(warehouse(spark, tables_dir, channel_id).channels())


def channel_videos(spark: SparkSession, tables_dir: str,
                   channel_id: str | None = None) -> DataFrame:
    return R.channel_videos(warehouse(spark, tables_dir, channel_id).videos())


def channel_comments(spark: SparkSession, tables_dir: str,
                     channel_id: str | None = None) -> DataFrame:
    return R.channel_comments(warehouse(spark, tables_dir, channel_id).comments())


def duration_vs_views(spark: SparkSession, tables_dir: str,
                      channel_id: str | None = None) -> DataFrame:
    v = warehouse(spark, tables_dir, channel_id).videos(
        "video_id", "channel_id", "title", "channel_name", "duration", "views")
    return R.duration_vs_views(v)


def channel_directory(spark: SparkSession, tables_dir: str,
                      channel_id: str | None = None) -> DataFrame:
    return R.channel_directory(warehouse(spark, tables_dir, channel_id).channels(
        "channel_id", "channel_name", "profile_picture"))


def channel_stats(spark: SparkSession, tables_dir: str,
                  channel_id: str | None = None) -> DataFrame:
    return R.channel_stats(warehouse(spark, tables_dir, channel_id).channels(
        "channel_id", "channel_name", "subscription_count", "total_videos", "channel_views"))


# ---------------------------------------------------------------- trends

def _dated_videos(spark: SparkSession, tables_dir: str, channel_id: str | None,
                  *extra: str) -> DataFrame:
    return warehouse(spark, tables_dir, channel_id).videos("channel_id", "published_date", *extra)


def monthly_uploads(spark: SparkSession, tables_dir: str,
                    channel_id: str | None = None) -> DataFrame:
    return R.monthly_uploads(_dated_videos(spark, tables_dir, channel_id))


def monthly_views(spark: SparkSession, tables_dir: str,
                  channel_id: str | None = None) -> DataFrame:
    return R.monthly_views(_dated_videos(spark, tables_dir, channel_id, "views"))


def views_by_upload_hour(spark: SparkSession, tables_dir: str,
                         channel_id: str | None = None) -> DataFrame:
    return R.views_by_upload_hour(_dated_videos(spark, tables_dir, channel_id, "views"))


def views_by_weekday(spark: SparkSession, tables_dir: str,
                     channel_id: str | None = None) -> DataFrame:
    return R.views_by_weekday(_dated_videos(spark, tables_dir, channel_id, "views"))


def weekday_hour_views(spark: SparkSession, tables_dir: str,
                       channel_id: str | None = None) -> DataFrame:
    return R.weekday_hour_views(_dated_videos(spark, tables_dir, channel_id, "views"))


def upload_months(spark: SparkSession, tables_dir: str,
                  channel_id: str | None = None) -> DataFrame:
    return R.upload_months(_dated_videos(spark, tables_dir, channel_id))


def upload_years(spark: SparkSession, tables_dir: str,
                 channel_id: str | None = None) -> DataFrame:
    return R.upload_years(_dated_videos(spark, tables_dir, channel_id))


def long_video_years(spark: SparkSession, tables_dir: str,
                     channel_id: str | None = None) -> DataFrame:
    return R.long_video_years(_dated_videos(spark, tables_dir, channel_id, "duration_seconds"))


def long_videos_in_year(spark: SparkSession, tables_dir: str, channel_id: str | None = None,
                        year: int = LONG_VIDEO_YEAR) -> DataFrame:
    v = warehouse(spark, tables_dir, channel_id).videos(
        "video_id", "channel_name", "title", "thumbnail", "published_date", "duration_seconds")
    return R.long_videos_in_year(v, year)


def avg_duration_by_channel(spark: SparkSession, tables_dir: str,
                            channel_id: str | None = None) -> DataFrame:
    v = warehouse(spark, tables_dir, channel_id).videos("channel_name", "duration_seconds")
    return R.avg_duration_by_channel(v)


# ---------------------------------------------------------------- shorts

def _shorts(spark: SparkSession, tables_dir: str,
            channel_id: str | None = None) -> DataFrame:
    wh = warehouse(spark, tables_dir, channel_id)
    return R.shorts_with_channel(
        wh.channels("channel_id", "channel_name", "profile_picture"),
        wh.videos("video_id", "channel_id", "duration", "published_date", "duration_seconds"))


def shorts_with_channel(spark: SparkSession, tables_dir: str,
                        channel_id: str | None = None) -> DataFrame:
    return _shorts(spark, tables_dir, channel_id)


def monthly_shorts_by_channel(spark: SparkSession, tables_dir: str,
                              channel_id: str | None = None) -> DataFrame:
    return R.monthly_shorts_by_channel(_shorts(spark, tables_dir, channel_id))


def shorts_total_by_channel(spark: SparkSession, tables_dir: str,
                            channel_id: str | None = None) -> DataFrame:
    return R.shorts_total_by_channel(_shorts(spark, tables_dir, channel_id))


# ---------------------------------------------------------------- leaderboards

_CARD = ("channel_id", "video_id", "title", "thumbnail")


def top_videos_by_views(spark: SparkSession, tables_dir: str,
                        channel_id: str | None = None) -> DataFrame:
    return R.top_videos_by_views(warehouse(spark, tables_dir, channel_id).videos(
        "channel_id", "video_id", "title", "views"))


def top_videos_by_likes(spark: SparkSession, tables_dir: str,
                        channel_id: str | None = None) -> DataFrame:
    return R.top_videos_by_likes(warehouse(spark, tables_dir, channel_id).videos(
        "channel_id", "video_id", "title", "likes"))


def top_videos_by_views_and_likes(spark: SparkSession, tables_dir: str,
                                  channel_id: str | None = None) -> DataFrame:
    return R.top_videos_by_views_and_likes(warehouse(spark, tables_dir, channel_id).videos(
        *_CARD, "views", "likes"))


def channel_short_videos(spark: SparkSession, tables_dir: str,
                         channel_id: str | None = None) -> DataFrame:
    return R.channel_short_videos(warehouse(spark, tables_dir, channel_id).videos(
        *_CARD, "views", "duration_seconds"))


def channel_long_videos(spark: SparkSession, tables_dir: str,
                        channel_id: str | None = None) -> DataFrame:
    return R.channel_long_videos(warehouse(spark, tables_dir, channel_id).videos(
        *_CARD, "views", "duration_seconds"))


def low_view_videos(spark: SparkSession, tables_dir: str,
                    channel_id: str | None = None) -> DataFrame:
    return R.low_view_videos(warehouse(spark, tables_dir, channel_id).videos(*_CARD, "views", "likes"))


def videos_in_month(spark: SparkSession, tables_dir: str, channel_id: str | None = None,
                    month: int = MONTH_OF_LIST, year: int = YEAR_OF_LIST) -> DataFrame:
    v = warehouse(spark, tables_dir, channel_id).videos(
        *_CARD, "duration", "duration_seconds", "published_date", "views", "likes", "comments")
    return R.videos_in_month(v, month, year)


def _board(spark: SparkSession, tables_dir: str, channel_id: str | None, long: bool, metric: str,
           n: int) -> DataFrame:
    v = warehouse(spark, tables_dir, channel_id).videos(
        "video_id", "channel_name", "title", "thumbnail", "duration_seconds", metric)
    keep = R.is_long() if long else R.is_short()
    return R.leaderboard(v, keep, metric, n)


def top_long_by_views(spark: SparkSession, tables_dir: str,
                      channel_id: str | None = None) -> DataFrame:
    return _board(spark, tables_dir, channel_id, True, "views", 20)


def top_long_by_likes(spark: SparkSession, tables_dir: str,
                      channel_id: str | None = None) -> DataFrame:
    return _board(spark, tables_dir, channel_id, True, "likes", 10)


def top_long_by_comments(spark: SparkSession, tables_dir: str,
                         channel_id: str | None = None) -> DataFrame:
    return _board(spark, tables_dir, channel_id, True, "comments", 20)


def top_shorts_by_views(spark: SparkSession, tables_dir: str,
                        channel_id: str | None = None) -> DataFrame:
    return _board(spark, tables_dir, channel_id, False, "views", 20)


def top_shorts_by_likes(spark: SparkSession, tables_dir: str,
                        channel_id: str | None = None) -> DataFrame:
    return _board(spark, tables_dir, channel_id, False, "likes", 20)


def top_shorts_by_comments(spark: SparkSession, tables_dir: str,
                           channel_id: str | None = None) -> DataFrame:
    return _board(spark, tables_dir, channel_id, False, "comments", 20)


# ---------------------------------------------------------------- comments

def most_discussed_videos(spark: SparkSession, tables_dir: str,
                          channel_id: str | None = None) -> DataFrame:
    wh = warehouse(spark, tables_dir, channel_id)
    return R.most_discussed_videos(wh.comments("channel_id", "video_id", "comment_text"),
                                   wh.videos("video_id", "thumbnail", "title"))


def comment_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_comments(spark, tables_dir, "comment_id").select(
        "channel_id", "comment_id", "video_id", "polarity", "sentiment")


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_distribution(scored_comments(spark, tables_dir))


def video_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.video_sentiment_summary(scored_comments(spark, tables_dir))


def monthly_sentiment_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_sentiment_by_channel(
        scored_comments(spark, tables_dir, "comment_published_date"))


def channel_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return R.channel_scorecard(
        wh.channels("channel_id", "channel_name"),
        wh.videos("channel_id", "views", "likes", "comments", "duration_seconds"),
        scored_comments(spark, tables_dir))


def approx_distinct_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_commenters(
        warehouse(spark, tables_dir).comments("channel_id", "comment_author"))


def approx_view_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_view_percentiles(warehouse(spark, tables_dir).videos("channel_id", "views"))


def engagement_by_length(spark: SparkSession, tables_dir: str,
                         channel_id: str | None = None) -> DataFrame:
    return R.engagement_by_length(warehouse(spark, tables_dir, channel_id).videos(
        "channel_id", "duration_seconds", "views", "likes", "comments"))


def breakout_videos(spark: SparkSession, tables_dir: str,
                    channel_id: str | None = None) -> DataFrame:
    """Videos measured by what was usual for their channel when they came out."""
    return R.breakout_videos(warehouse(spark, tables_dir, channel_id).videos(
        "video_id", "channel_id", "published_date", "views"))

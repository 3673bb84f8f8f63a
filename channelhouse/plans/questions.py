"""The fixed menu questions, and caller-given SQL over the warehouse.

``answer`` dispatches a menu question to its report, over all stored channels or
only the documents of one.
``query_warehouse`` runs a parameterised statement against the three published
tables, registered as temporary views.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from channelhouse.operators.warehouse import TABLES
from channelhouse.plans import reports as R
from channelhouse.plans.home import ChannelHome
from channelhouse.session import new_work_dir

# Menu question -> report job. Each answers for every channel unless a channel
# id is given.
QUESTIONS: dict[str, Callable[..., DataFrame]] = {
    "All channels in the database": R.channel_stats,
    "Videos of a chosen month and year": R.videos_in_month,
    "Short videos of the channel": R.channel_short_videos,
    "Long videos of the channel": R.channel_long_videos,
    "Top 10 videos by views and likes": R.top_videos_by_views_and_likes,
    "Videos with fewer than 500 views": R.low_view_videos,
    "Top 10 most discussed videos": R.most_discussed_videos,
    "Top 20 long videos by views": R.top_long_by_views,
    "Top 10 long videos by likes": R.top_long_by_likes,
    "Top 20 long videos by comments": R.top_long_by_comments,
    "Long videos of a chosen year": R.long_videos_in_year,
    "Average duration per channel": R.avg_duration_by_channel,
    "Top 20 shorts by views": R.top_shorts_by_views,
    "Top 20 shorts by likes": R.top_shorts_by_likes,
    "Top 20 shorts by comments": R.top_shorts_by_comments,
    "Shorts per channel and month": R.monthly_shorts_by_channel,
    "Total shorts per channel": R.shorts_total_by_channel,
}

DEFAULT_QUESTION = "Top 20 long videos by views"


def answer(spark: SparkSession, tables_dir: str, question: str, channel_id: str | None = None,
           **choices: int) -> DataFrame:
    """The report of a menu question, for all channels or for one.

    ``choices`` are ``month`` and ``year`` for "Videos of a chosen month and
    year", and ``year`` for "Long videos of a chosen year".
    """
    if question not in QUESTIONS:
        raise KeyError(f"unknown question: {question!r}")
    return QUESTIONS[question](spark, tables_dir, channel_id=channel_id, **choices)


def fixed_question_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default menu question over all stored channels."""
    return answer(spark, tables_dir, DEFAULT_QUESTION)


def query_warehouse(spark: SparkSession, tables_dir: str, sql: str | None = None,
                    home: str | None = None, **params) -> DataFrame:
    """Run a statement with ``:name`` parameter markers over the warehouse tables.

    It reads the tables published in ``home``, and of those only the columns it
    names. They are built on first use, and without a ``home`` for each call.
    """
    place = ChannelHome.opened(spark, home or new_work_dir(spark, "query_warehouse"), tables_dir)
    tables = place.warehouse()
    for name in TABLES:
        tables.table(name).createOrReplaceTempView(name)
    if sql is None:
        sql, params = DEFAULT_STATEMENT, dict(DEFAULT_PARAMS)
    return spark.sql(sql, args=params)


# A statement with a bound parameter: per channel, long videos and their views.
DEFAULT_STATEMENT = """
SELECT v.channel_id, c.channel_name, count(*) AS long_videos,
       sum(coalesce(v.views, 0)) AS long_views
FROM videos v JOIN channels c ON v.channel_id = c.channel_id
WHERE v.duration_seconds > :min_seconds
GROUP BY v.channel_id, c.channel_name
"""
DEFAULT_PARAMS = {"min_seconds": 120}

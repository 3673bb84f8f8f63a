"""Dashboard charts, channel comparisons and leaderboards over the warehouse.

Every report covers all channels in one job, keyed by ``channel_id``; the
single-channel view gets the tables of that channel's documents only.
Inputs are the typed tables (see ``operators.warehouse``), so each function
also works on a written warehouse version.

Aggregates are partial-then-final (map-side combine), so a channel holding a
third of all rows costs one pre-aggregated row per task. Bounded leaderboards
use a row-number window that plans as a partial group limit; unbounded rank
lists use ``rank_all_within``, which splits large channels over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions import (
    LONG_OVER_SECONDS, SHORT_MAX_SECONDS, compact_label, date_label, duration_minutes,
    hour_label, hour_of_day, india_date_label, length_class, month_name, month_start,
    upload_year, weekday_name, weekday_no, year_month)
from channelhouse.operators.ranking import rank_all_within, top_k_within

def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _z(name: str) -> Column:
    """A counter with null reported as zero."""
    return F.coalesce(F.col(name), _zero())


# ---------------------------------------------------------------- per-video columns

def duration_seconds_table(videos: DataFrame) -> DataFrame:
    return videos.select("video_id", "duration", "duration_seconds", "duration_seconds_legacy")


def duration_minutes_table(videos: DataFrame) -> DataFrame:
    return videos.select("video_id", duration_minutes("duration").alias("duration_minutes"))


def length_class_table(videos: DataFrame, short_max: int = SHORT_MAX_SECONDS,
                       long_over: int = LONG_OVER_SECONDS) -> DataFrame:
    return videos.select(
        "video_id", "duration_seconds",
        length_class("duration_seconds", short_max, long_over).alias("length_class"),
        length_class("duration_seconds_legacy", short_max, long_over)
        .alias("length_class_legacy"))


def publish_calendar(videos: DataFrame) -> DataFrame:
    ts = F.col("published_date")
    return videos.select(
        "video_id", upload_year(ts).alias("upload_year"), month_start(ts).alias("upload_month"),
        month_name(ts).alias("month_name"), year_month(ts).alias("year_month"),
        date_label(ts).alias("date_label"), hour_of_day(ts).alias("hour"),
        hour_label(ts).alias("hour_label"), weekday_name(ts).alias("weekday_name"),
        weekday_no(ts).alias("weekday_no"))


def compact_counts(videos: DataFrame) -> DataFrame:
    out = [F.col("video_id")]
    for c in ("views", "likes", "comments"):
        out += [_z(c).alias(c), compact_label(_z(c)).alias(f"{c}_label")]
    return videos.select(*out)


# ---------------------------------------------------------------- channel views

def channel_profile(channels: DataFrame) -> DataFrame:
    """Profile card per channel; only the join date is shown in India time."""
    return channels.select(
        "channel_id", "channel_name", "subscription_count", "total_videos", "channel_views",
        "channel_description", "profile_picture", "youtube_link",
        india_date_label("joined_at").alias("joined_label"))


def channel_videos(videos: DataFrame) -> DataFrame:
    """Videos with missing like and comment counts reported as zero."""
    return videos.withColumn("likes", _z("likes")).withColumn("comments", _z("comments"))


def channel_comments(comments: DataFrame) -> DataFrame:
    return comments


def duration_vs_views(videos: DataFrame) -> DataFrame:
    return videos.select("video_id", "channel_id", "title", "channel_name",
                         duration_minutes("duration").alias("duration_minutes"), "views")


def channel_directory(channels: DataFrame) -> DataFrame:
    return channels.select("channel_id", "channel_name", "profile_picture")


def channel_stats(channels: DataFrame) -> DataFrame:
    return channels.select(
        "channel_id", "channel_name", "subscription_count",
        compact_label("subscription_count").alias("subscription_label"),
        "total_videos", "channel_views")


# ---------------------------------------------------------------- trends

def _dated(videos: DataFrame) -> DataFrame:
    return videos.filter(F.col("published_date").isNotNull())


def monthly_uploads(videos: DataFrame) -> DataFrame:
    return (_dated(videos).groupBy("channel_id", month_start("published_date").alias("upload_month"))
            .agg(F.count(F.lit(1)).alias("video_count")))


def monthly_views(videos: DataFrame) -> DataFrame:
    return (_dated(videos).groupBy("channel_id", month_start("published_date").alias("upload_month"))
            .agg(F.sum(_z("views")).alias("total_views")))


def weekday_hour_views(videos: DataFrame) -> DataFrame:
    """Uploads and views per (weekday, hour) of upload: both publish-time charts in one grid."""
    return (_dated(videos)
            .groupBy("channel_id", weekday_no("published_date").alias("weekday_no"),
                     hour_of_day("published_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("video_count"), F.sum(_z("views")).alias("views")))


def views_by_upload_hour(videos: DataFrame) -> DataFrame:
    """Views by upload hour, labelled on the 12-hour clock; report order is the clock hour."""
    return (_dated(videos)
            .groupBy("channel_id", hour_of_day("published_date").alias("hour"))
            .agg(F.sum(_z("views")).alias("views"))
            .select("channel_id", "hour",
                    F.date_format(F.make_timestamp(F.lit(2000), F.lit(1), F.lit(1), F.col("hour"),
                                                   F.lit(0), F.lit(0)), "hh a").alias("hour_label"),
                    "views"))


def views_by_weekday(videos: DataFrame) -> DataFrame:
    return (_dated(videos)
            .groupBy("channel_id", weekday_no("published_date").alias("weekday_no"))
            .agg(F.sum(_z("views")).alias("views"))
            .select("channel_id", "weekday_no",
                    # 2024-01-01 is a Monday, so adding weekday_no names the day.
                    F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("weekday_no")),
                                  "EEEE").alias("day_of_week"),
                    "views"))


def upload_months(videos: DataFrame) -> DataFrame:
    return (_dated(videos)
            .select("channel_id", F.month("published_date").cast("int").alias("month_no"))
            .distinct()
            .select("channel_id", "month_no",
                    F.date_format(F.make_date(F.lit(2000), F.col("month_no"), F.lit(1)), "MMMM")
                    .alias("month_name")))


def upload_years(videos: DataFrame) -> DataFrame:
    return _dated(videos).select("channel_id", upload_year("published_date").alias("upload_year")
                                 ).distinct()


def long_video_years(videos: DataFrame, long_over: int = LONG_OVER_SECONDS) -> DataFrame:
    """Years with a video over ``long_over`` seconds; the smallest is the default choice."""
    years = (_dated(videos).filter(F.col("duration_seconds") > long_over)
             .select(upload_year("published_date").alias("upload_year")).distinct())
    # At most one row per calendar year reaches this window.
    first = F.min("upload_year").over(Window.partitionBy())
    return years.select("upload_year", (F.col("upload_year") == first).alias("is_default"))


def long_videos_in_year(videos: DataFrame, year: int, long_over: int = LONG_OVER_SECONDS,
                        ) -> DataFrame:
    return long_videos_by_year(videos.filter(F.year("published_date") == year), long_over)


def long_videos_by_year(videos: DataFrame, long_over: int = LONG_OVER_SECONDS) -> DataFrame:
    """``long_videos_in_year`` for every year, which is a column."""
    return (_dated(videos).filter(F.col("duration_seconds") > long_over)
            .select("video_id", "channel_name", "title", "thumbnail",
                    upload_year("published_date").alias("upload_year")))


def avg_duration_by_channel(videos: DataFrame) -> DataFrame:
    """Mean duration per channel name in whole minutes, halves rounded to even."""
    return (videos.groupBy("channel_name")
            .agg(F.bround(F.avg("duration_seconds") / 60).cast("bigint").alias("avg_minutes")))


# ---------------------------------------------------------------- shorts and channels

def shorts_with_channel(channels: DataFrame, videos: DataFrame,
                        short_max: int = SHORT_MAX_SECONDS) -> DataFrame:
    """Shorts joined to their channel, named and pictured by the channel row.

    The channel side is one row per channel; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and otherwise
    splits a hot channel's partition (skew join).
    """
    shorts = videos.filter(F.col("duration_seconds") <= short_max).select(
        "video_id", "channel_id", "duration", "published_date")
    ch = channels.select("channel_id", F.col("channel_name").alias("name"),
                         F.col("profile_picture").alias("picture"))
    return shorts.join(ch, "channel_id").select(
        "video_id", "channel_id", "name", "picture", "duration", "published_date")


def monthly_shorts_by_channel(shorts: DataFrame) -> DataFrame:
    return (shorts.groupBy("name", year_month("published_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("video_count")))


def shorts_total_by_channel(shorts: DataFrame) -> DataFrame:
    """Shorts per channel name; the picture is that of the smallest channel_id."""
    return (shorts.groupBy("name")
            .agg(F.min_by("picture", "channel_id").alias("picture"),
                 F.count(F.lit(1)).alias("shorts_count")))


# ---------------------------------------------------------------- leaderboards

def _ranked_per_channel(videos: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    order = [*order, F.col("video_id").asc_nulls_first()]
    if k is None:
        return rank_all_within(videos, "channel_id", order)
    return top_k_within(videos, ["channel_id"], order, k)


def top_videos_by_views(videos: DataFrame, n: int = 10) -> DataFrame:
    v = videos.select("channel_id", "video_id", "title", _z("views").alias("views"))
    return _ranked_per_channel(v, [F.desc("views")], n).select(
        "channel_id", "rank", "video_id", "title", "views")


def top_videos_by_likes(videos: DataFrame, n: int = 10) -> DataFrame:
    v = videos.select("channel_id", "video_id", "title", _z("likes").alias("likes"))
    return _ranked_per_channel(v, [F.desc("likes")], n).select(
        "channel_id", "rank", "video_id", "title", "likes")


def top_videos_by_views_and_likes(videos: DataFrame, n: int = 10) -> DataFrame:
    v = videos.select("channel_id", "video_id", "title", "thumbnail",
                      _z("views").alias("views"), _z("likes").alias("likes"))
    return _ranked_per_channel(v, [F.desc("views"), F.desc("likes")], n).select(
        "channel_id", "rank", "video_id", "title", "thumbnail", "views",
        compact_label("views").alias("views_label"), "likes",
        compact_label("likes").alias("likes_label"))


def _views_list(videos: DataFrame, keep: Column, title: Column) -> DataFrame:
    v = videos.filter(keep).select("channel_id", "video_id", title.alias("title"), "thumbnail",
                                   _z("views").alias("views"))
    return _ranked_per_channel(v, [F.desc("views")], None).select(
        "channel_id", "rank", "video_id", "title", "thumbnail", "views",
        compact_label("views").alias("views_label"))


def channel_short_videos(videos: DataFrame, short_max: int = SHORT_MAX_SECONDS) -> DataFrame:
    """All shorts of each channel by views; a missing title reads 'No Title'."""
    return _views_list(videos, F.col("duration_seconds") <= short_max,
                       F.coalesce(F.col("title"), F.lit("No Title")))


def channel_long_videos(videos: DataFrame, over: int = SHORT_MAX_SECONDS) -> DataFrame:
    """All videos over one minute of each channel by views."""
    return _views_list(videos, F.col("duration_seconds") > over, F.col("title"))


def low_view_videos(videos: DataFrame, below: int = 500) -> DataFrame:
    """Videos under ``below`` views, fewest first; likes are not filtered."""
    v = (videos.filter(F.col("views") < below)
         .select("channel_id", "video_id", "title", "thumbnail", "views",
                 _z("likes").alias("likes")))
    return _ranked_per_channel(v, [F.asc("views"), F.asc("likes")], None).select(
        "channel_id", "rank", "video_id", "title", "thumbnail", "views",
        compact_label("views").alias("views_label"), "likes",
        compact_label("likes").alias("likes_label"))


_LISTED = ["channel_id", "rank", "video_id", "title", "thumbnail",
           "views", "views_label", "likes", "likes_label", "comments", "comments_label", "date_label", "duration"]


def _listed_by(videos: DataFrame, group: str) -> DataFrame:
    """Videos of each group, longest first, unknown durations last."""
    ts = F.col("published_date")
    counts = [_z(c).alias(c) for c in ("views", "likes", "comments")]
    v = videos.select("channel_id", "video_id", "title", "thumbnail", "duration", "duration_seconds",
                      date_label(ts).alias("date_label"), *counts, *[group] * (group != "channel_id"))
    order = [F.col("duration_seconds").desc_nulls_last(), F.col("video_id").asc_nulls_first()]
    return rank_all_within(v, group, order).withColumns(
        {f"{c}_label": compact_label(c) for c in ("views", "likes", "comments")})


def videos_in_month(videos: DataFrame, month: int, year: int) -> DataFrame:
    """One month's videos per channel, longest first, unknown durations last."""
    ts = F.col("published_date")
    return _listed_by(videos.filter((F.year(ts) == year) & (F.month(ts) == month)), "channel_id").select(*_LISTED)


def videos_by_month(videos: DataFrame) -> DataFrame:
    """``videos_in_month`` for every month that has videos, ranked in one pass."""
    ts = F.col("published_date")
    period = F.struct("channel_id", F.year(ts).alias("year"), F.month(ts).alias("month"))
    return _listed_by(_dated(videos).withColumn("period", period), "period").select(
        "period.year", "period.month", *_LISTED)


def leaderboard(videos: DataFrame, keep: Column, metric: str, n: int) -> DataFrame:
    """Top n videos across all channels by a counter (null as 0), ties by video_id."""
    v = videos.filter(keep).select("video_id", "channel_name", "title", "thumbnail",
                                   _z(metric).alias("value"))
    return top_k_within(v, [], [F.desc("value"), F.asc_nulls_first("video_id")], n).select(
        "rank", "video_id", "channel_name", "title", "thumbnail", "value",
        compact_label("value").alias("value_label"))


def is_long(over: int = LONG_OVER_SECONDS) -> Column:
    return F.col("duration_seconds") > over


def is_short(short_max: int = SHORT_MAX_SECONDS) -> Column:
    return F.col("duration_seconds") <= short_max


# ---------------------------------------------------------------- comments

def most_discussed_videos(comments: DataFrame, videos: DataFrame, n: int = 10) -> DataFrame:
    """Per comment channel, the n (thumbnail, title) groups with most stored comments.

    Comments are counted per (channel, video) before the join, so the join
    sees one row per commented video instead of one per comment, and a hot
    video is combined map-side.
    """
    per_video = (comments.groupBy("channel_id", "video_id")
                 .agg(F.count("comment_text").alias("cnt")))
    joined = per_video.join(videos.select("video_id", "thumbnail", "title"), "video_id")
    groups = joined.groupBy("channel_id", "thumbnail", "title").agg(F.sum("cnt").alias("cnt"))
    order = [F.desc("cnt"), F.asc_nulls_first("thumbnail"), F.asc_nulls_first("title")]
    return top_k_within(groups, ["channel_id"], order, n).select(
        "channel_id", "rank", "thumbnail", "title", "cnt")


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Label counts per channel and each label's share of the channel's labelled comments."""
    return label_shares(scored.filter(F.col("sentiment").isNotNull())
                        .groupBy("channel_id", "sentiment").agg(F.count(F.lit(1)).alias("comment_count")))


def label_shares(counts: DataFrame) -> DataFrame:
    """Add each label's share to label counts per channel."""
    # At most three label rows per channel reach this window.
    total = F.sum("comment_count").over(Window.partitionBy("channel_id"))
    return counts.select("channel_id", "sentiment", "comment_count",
                         (F.col("comment_count") / total).cast("double").alias("share"))


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment") == lab).cast("bigint").alias(lab.lower())
            for lab in ("Positive", "Negative", "Neutral")]


def video_sentiment_summary(scored: DataFrame) -> DataFrame:
    return (scored.filter(F.col("video_id").isNotNull())
            .groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("comment_count"), *_label_counts(),
                 F.avg("polarity").alias("mean_polarity")))


def monthly_sentiment_by_channel(scored: DataFrame) -> DataFrame:
    s = scored.filter(F.col("sentiment").isNotNull()
                      & F.col("comment_published_date").isNotNull())
    agg = s.groupBy("channel_id", month_start("comment_published_date").alias("comment_month")
                    ).agg(*_label_counts())
    total = F.col("positive") + F.col("negative") + F.col("neutral")
    return agg.withColumn("positive_share", (F.col("positive") / total).cast("double"))


def channel_scorecard(channels: DataFrame, videos: DataFrame, scored: DataFrame) -> DataFrame:
    """One comparison row per channel: catalogue, reach, length mix, comments, sentiment.

    Videos and comments are each aggregated to one row per channel before
    joining the channel rows, so no join sees more than one row per channel.
    """
    cls = length_class("duration_seconds")
    v = videos.groupBy(F.col("channel_id").alias("_vc")).agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum(_z("views")).alias("total_views"),
        F.sum(_z("likes")).alias("total_likes"),
        F.sum(_z("comments")).alias("total_comment_counter"),
        F.count_if(cls == "short").cast("bigint").alias("shorts"),
        F.count_if(cls == "mid").cast("bigint").alias("mids"),
        F.count_if(cls == "long").cast("bigint").alias("longs"),
        F.count_if(cls.isNull()).cast("bigint").alias("unknown_length"),
        F.bround(F.avg("duration_seconds") / 60).cast("bigint").alias("avg_minutes"))
    c = scored.groupBy(F.col("channel_id").alias("_cc")).agg(
        F.count(F.lit(1)).alias("stored_comments"), *_label_counts())
    zero_cols = ["n_videos", "total_views", "total_likes", "total_comment_counter", "shorts",
                 "mids", "longs", "unknown_length", "stored_comments", "positive", "negative",
                 "neutral"]
    joined = (channels.select("channel_id", "channel_name")
              .join(v, F.col("channel_id") == F.col("_vc"), "left")
              .join(c, F.col("channel_id") == F.col("_cc"), "left"))
    return joined.select(
        "channel_id", "channel_name",
        *[F.coalesce(F.col(z), _zero()).alias(z) for z in zero_cols[:8]],
        "avg_minutes",
        *[F.coalesce(F.col(z), _zero()).alias(z) for z in zero_cols[8:]])


# ---------------------------------------------------------------- estimates

def approx_distinct_commenters(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per channel (sketches merge map-side)."""
    return comments.groupBy("channel_id").agg(
        F.approx_count_distinct("comment_author", rsd).cast("double").alias("distinct_authors"))


def approx_view_percentiles(videos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-channel p50/p90/p99 of views from a mergeable quantile sketch.

    With ``accuracy`` a the rank error is at most n / a; every value returned
    is one of the channel's views.
    """
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (videos.filter(F.col("views").isNotNull()).groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("channel_id", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def engagement_by_length(videos: DataFrame) -> DataFrame:
    """Likes and comments per view of each channel's short, mid and long videos.

    Weighted by views; null counters are 0, and rates of no views null. Videos of
    unknown length or channel form groups of their own.
    """
    def total(c: str) -> Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0)))

    views = F.nullif(total("views"), F.lit(0))
    return (videos.withColumn("length_class", length_class("duration_seconds"))
            .groupBy("channel_id", "length_class")
            .agg(F.count(F.lit(1)).alias("n_videos"), (total("likes") / views).alias("like_rate"),
                 (total("comments") / views).alias("comment_rate")))


def breakout_videos(videos: DataFrame, before: int = 10, span: int = 10_000) -> DataFrame:
    """Each video's views against the median of the channel's ``before`` uploads just before it.

    Large channels are split into spans of uploads, each with the last few of the
    span before, so no task sorts a whole channel.
    """
    v = _dated(videos).select("video_id", "channel_id", "published_date", _z("views").alias("views"))
    placed = rank_all_within(v, "channel_id", [F.asc("published_date"), F.asc_nulls_first("video_id")], "place", "bigint")
    at = F.expr(f"(place - 1) div {span}")
    spans = F.when((F.col("place") - 1) % span >= span - before, F.array(at, at + 1)).otherwise(F.array(at))
    earlier = Window.partitionBy("channel_id", "span").orderBy("place").rowsBetween(-before, -1)
    views = F.array_sort(F.collect_list("views").over(earlier))
    n = F.size("earlier")
    middle = [F.get("earlier", F.floor(k / 2).cast("int")) for k in (n - 1, n)]
    rated = (placed.withColumn("span", F.explode(spans)).withColumn("earlier", views)
             .where(F.col("span") == at)
             .withColumn("typical_views", F.when(n > 0, (middle[0] + middle[1]) / F.lit(2.0))))
    return rated.select("video_id", "channel_id", "published_date", "views", "typical_views",
                        (F.col("views") / F.nullif("typical_views", F.lit(0.0))).alias("times_typical"))

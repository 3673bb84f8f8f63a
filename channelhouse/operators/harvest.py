"""Judging harvests and assembling channel documents from landed pages.

A harvest is one ``(channel_id, harvested_at)`` of the channel pages; pages of
the playlist, video and thread tables belong to it by those two columns. Every
check is an aggregate per harvest, combined map-side before the shuffle, so a
channel holding a large share of the thread pages sends one partial row per
task. Pages delivered twice count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions import counter
from channelhouse.schemas import PAGE_KEY
from channelhouse.sources.pages import CHANNEL_LINK_PREFIX, thumbnail_url, uploads_playlists

HARVEST = ["channel_id", "harvested_at"]

# Largest number of video and comment entries kept in one document row; a
# larger channel is split over several rows (parts) of the store.
MAX_ENTRIES_PER_PART = 10_000

COMMENTS_DISABLED = "commentsDisabled"


def _first_reason(error: Column) -> Column:
    return F.get(error["errors"], 0)["reason"]


def _is_failed(error: Column) -> Column:
    """Every thread error fails the harvest except 403 commentsDisabled."""
    skipped = (error["code"] == 403) & (_first_reason(error) == COMMENTS_DISABLED)
    return ~F.coalesce(skipped, F.lit(False))


def triage_comment_errors(thread_pages: DataFrame) -> DataFrame:
    """Per (harvest, video) with error pages: 'skipped' (comments disabled) or 'failed'.

    code and reason come from the lowest page number among the error pages
    with the chosen outcome.
    """
    e = F.col("error")
    errors = thread_pages.filter(e.isNotNull()).select(
        *HARVEST, F.col("request_id").alias("video_id"), _is_failed(e).alias("failed"),
        F.struct(F.col("page_no"), e["code"].alias("code"),
                 _first_reason(e).alias("reason")).alias("page"))
    agg = errors.groupBy(*HARVEST, "video_id").agg(
        F.max("failed").alias("any_failed"),
        F.min(F.when(F.col("failed"), F.col("page"))).alias("first_failed"),
        F.min(F.when(~F.col("failed"), F.col("page"))).alias("first_skipped"))
    chosen = F.when(F.col("any_failed"), F.col("first_failed")).otherwise(F.col("first_skipped"))
    return agg.select(*HARVEST, "video_id", chosen["code"].alias("code"),
                      chosen["reason"].alias("reason"),
                      F.when(F.col("any_failed"), "failed").otherwise("skipped").alias("outcome"))


def _usable(item: Column) -> Column:
    """Whether a channel item has an id and an uploads playlist."""
    return F.coalesce(item["id"].isNotNull()
                      & item["contentDetails"]["relatedPlaylists"]["uploads"].isNotNull(),
                      F.lit(False))


def _prints() -> list[Column]:
    """Two hashes of a page's content; the second also tells apart which of its fields are null."""
    return [F.xxhash64("items", "error").alias("fp1"),
            F.xxhash64(F.col("items").cast("string"), F.col("error").cast("string")).alias("fp2")]


def page_facts(pages: DataFrame, kind: str) -> DataFrame:
    """Narrow per-page facts for judging harvests; ``kind`` names the page table.

    ``channel_ok``: a channel page whose first item has an id and an uploads
    playlist. ``comment_error``: a thread page with an error other than comments
    disabled. ``missing_field``: a video page with an item lacking id, view
    count or every thumbnail. The two fingerprints identify the page content,
    so re-deliveries can be removed without moving the items.
    """
    first = F.get(F.col("items"), 0)
    no = F.lit(None).cast("boolean")
    channel_ok = no
    comment_error = no
    missing_field = no
    if kind == "channel_pages":
        channel_ok = _usable(first)
    elif kind == "thread_pages":
        comment_error = F.col("error").isNotNull() & _is_failed(F.col("error"))
    elif kind == "video_pages":
        missing_field = F.coalesce(F.exists("items", lambda i: (
            i["id"].isNull() | i["statistics"]["viewCount"].isNull()
            | thumbnail_url(i["snippet"]["thumbnails"]).isNull())), F.lit(False))
    return pages.select(
        F.lit(kind).alias("kind"), *PAGE_KEY, *_prints(),
        channel_ok.alias("channel_ok"), comment_error.alias("comment_error"),
        missing_field.alias("missing_field"),
        F.coalesce(F.size("items"), F.lit(0)).alias("n_items"))


def outcomes_from_facts(facts: DataFrame, content: bool = False) -> DataFrame:
    """Judge every harvest that has a channel page, from the page facts of all four tables.

    Reasons in order: 'unknown_channel' (no usable channel item), 'comment_error'
    (a thread error other than comments disabled), 'missing_field' (a video item
    without id, view count or any thumbnail). Item counts are over distinct
    pages, whatever the outcome. With ``content`` there is also a number that
    changes when any page of the harvest does.
    """
    distinct = facts.dropDuplicates(["kind", *PAGE_KEY, "fp1", "fp2"])
    kind = F.col("kind")

    def items_of(k: str) -> Column:
        return F.coalesce(F.sum(F.when(kind == k, F.col("n_items"))), F.lit(0)).cast("bigint")

    agg = distinct.groupBy(*HARVEST).agg(
        F.max(kind == "channel_pages").alias("_has_channel"),
        F.coalesce(F.max("channel_ok"), F.lit(False)).alias("_channel_ok"),
        F.coalesce(F.max("comment_error"), F.lit(False)).alias("_comment_error"),
        F.coalesce(F.max("missing_field"), F.lit(False)).alias("_missing"),
        items_of("video_pages").alias("n_videos"),
        items_of("thread_pages").alias("n_comments"),
        F.sum(F.col("fp2").cast("decimal(38,0)")).cast("decimal(38,0)").alias("content"))
    reason = (F.when(~F.col("_channel_ok"), "unknown_channel")
              .when(F.col("_comment_error"), "comment_error")
              .when(F.col("_missing"), "missing_field"))
    return (agg.filter(F.col("_has_channel"))
            .select(*HARVEST, reason.isNull().alias("accepted"), reason.alias("reason"),
                    "n_videos", "n_comments", *(["content"] if content else [])))


def all_page_facts(channel_pages: DataFrame, playlist_pages: DataFrame,
                   video_pages: DataFrame, thread_pages: DataFrame) -> DataFrame:
    return (page_facts(channel_pages, "channel_pages")
            .unionByName(page_facts(playlist_pages, "playlist_pages"))
            .unionByName(page_facts(video_pages, "video_pages"))
            .unionByName(page_facts(thread_pages, "thread_pages")))


def harvest_outcomes(channel_pages: DataFrame, playlist_pages: DataFrame, video_pages: DataFrame,
                     thread_pages: DataFrame, content: bool = False) -> DataFrame:
    """One row per harvest: accepted, the first reason it is not, and item counts."""
    return outcomes_from_facts(all_page_facts(channel_pages, playlist_pages, video_pages,
                                              thread_pages), content)


def latest_good_harvest(outcomes: DataFrame) -> DataFrame:
    """Per channel, its newest accepted harvest and how many other harvests it has."""
    return (outcomes.groupBy("channel_id")
            .agg(F.max(F.when(F.col("accepted"), F.col("harvested_at"))).alias("harvested_at"),
                 (F.count(F.lit(1)) - 1).alias("superseded"))
            .filter(F.col("harvested_at").isNotNull()))


def current_harvests(outcomes: DataFrame, *period: str) -> DataFrame:
    """Per channel (and ``period``) with an accepted harvest: the newest one, with its item counts."""
    w = Window.partitionBy("channel_id", *period).orderBy(F.desc("harvested_at"))
    return (outcomes.filter(F.col("accepted"))
            .withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
            .drop("_n", "accepted", "reason"))


def reject_repeated_videos(outcomes: DataFrame, video_pages: DataFrame) -> DataFrame:
    """The outcomes, with harvests that list a video twice rejected as 'repeated_video'.

    The warehouse takes each video once. Re-delivered pages count once.
    """
    ids = (video_pages.select(*PAGE_KEY, *_prints(), F.col("items")["id"].alias("ids"))
           .dropDuplicates([*PAGE_KEY, "fp1", "fp2"])
           .select(*HARVEST, F.explode("ids").alias("video_id")).where("video_id is not null"))
    repeated = (ids.groupBy(*HARVEST, "video_id").count().where("count > 1")
                .select(*HARVEST, F.lit("repeated_video").alias("_repeated")).distinct())
    reason = F.coalesce("reason", "_repeated")
    return outcomes.join(repeated, HARVEST, "left").withColumns(
        {"accepted": reason.isNull(), "reason": reason}).select(*outcomes.columns)


def channel_growth(outcomes: DataFrame, channel_pages: DataFrame) -> DataFrame:
    """Each accepted harvest's subscribers and views, and their change since the one before.

    Of several usable channel items in a harvest, the greatest of each count
    is taken. A change is null for a channel's first accepted harvest and where
    either count is hidden.
    """
    first = F.get(F.col("items"), 0)
    counts = (channel_pages.where(_usable(first))
              .select(*HARVEST, counter(first["statistics"]["subscriberCount"]).alias("s"),
                      counter(first["statistics"]["viewCount"]).alias("v"))
              .groupBy(*HARVEST).agg(F.max("s").alias("subscribers"), F.max("v").alias("channel_views")))
    w = Window.partitionBy("channel_id").orderBy("harvested_at")
    return (outcomes.where("accepted").select(*HARVEST).join(counts, HARVEST).select(
        *HARVEST, "subscribers", "channel_views",
        (F.col("subscribers") - F.lag("subscribers").over(w)).alias("subscribers_gained"),
        (F.col("channel_views") - F.lag("channel_views").over(w)).alias("views_gained")))


def open_requests(channel_pages: DataFrame, playlist_pages: DataFrame, video_pages: DataFrame,
                  thread_pages: DataFrame) -> DataFrame:
    """Requests that each harvest still has to make to be complete.

    A harvest asks for its uploads playlist, and for each listed video and that
    video's comments. A request is open if no page answers it (``not_sent``) or
    one of its pages has an error other than disabled comments (``failed``). Page
    numbers may have gaps, so these say nothing.
    """
    harvests = channel_pages.select(*HARVEST).distinct()
    playlists = uploads_playlists(channel_pages).select(
        *HARVEST, F.lit("playlist").alias("kind"), F.col("playlist_id").alias("requested_id"))
    listed = (playlist_pages.select(*HARVEST, F.explode(F.col("items")["contentDetails"]["videoId"]).alias("id"))
              .distinct().join(harvests, HARVEST, "left_semi"))
    asked = listed.select(*HARVEST, F.explode(F.array(F.lit("video"), F.lit("comments"))).alias("kind"),
                          F.col("id").alias("requested_id"))
    pages = {"playlist": playlist_pages, "video": video_pages, "comments": thread_pages}
    answers = reduce(DataFrame.unionAll, [some.select(
        *HARVEST, F.lit(kind).alias("kind"), F.col("request_id").alias("requested_id"),
        (F.col("error").isNotNull() & _is_failed(F.col("error"))).alias("failed")) for kind, some in pages.items()])
    key = [*HARVEST, "kind", "requested_id"]
    answered = answers.groupBy(*key).agg(F.max("failed").alias("failed"))
    reason = F.when(F.col("failed").isNull(), "not_sent").when(F.col("failed"), "failed")
    return (playlists.unionAll(asked).where("requested_id is not null").join(answered, key, "left")
            .select(*key, reason.alias("reason")).where("reason is not null"))


# ---------------------------------------------------------------- documents

def _channel_entry(i: Column) -> Column:
    s, st = i["snippet"], i["statistics"]
    return F.struct(
        s["title"].alias("channel_name"), i["id"].alias("channel_id"),
        st["subscriberCount"].alias("subscription_count"), st["viewCount"].alias("channel_views"),
        st["videoCount"].alias("Total_Videos"),
        s["localized"]["description"].alias("channel_description"),
        i["contentDetails"]["relatedPlaylists"]["uploads"].alias("playlist_id"),
        s["thumbnails"]["high"]["url"].alias("profile_picture"),
        s["publishedAt"].alias("joined_at"),
        F.concat(F.lit(CHANNEL_LINK_PREFIX), i["id"]).alias("youtube_link"))


def _video_entry(i: Column) -> Column:
    s, st, cd = i["snippet"], i["statistics"], i["contentDetails"]
    return F.struct(
        s["channelTitle"].alias("Channel_Name"), s["channelId"].alias("Channel_Id"),
        i["id"].alias("Video_Id"), s["title"].alias("Title"),
        thumbnail_url(s["thumbnails"]).alias("Thumbnail"), s["description"].alias("Description"),
        s["publishedAt"].alias("Published_Date"), cd["duration"].alias("Duration"),
        st["viewCount"].alias("Views"), st["likeCount"].alias("Likes"),
        st["commentCount"].alias("Comments"), st["favoriteCount"].alias("Favorite_Count"),
        cd["definition"].alias("Definition"), cd["caption"].alias("Caption_Status"))


def _comment_entry(i: Column) -> Column:
    top = i["snippet"]["topLevelComment"]
    return F.struct(
        i["snippet"]["channelId"].alias("Channel_ID"), top["id"].alias("Comment_ID"),
        top["snippet"]["videoId"].alias("Video_ID"),
        top["snippet"]["textOriginal"].alias("Comment_Text"),
        top["snippet"]["authorDisplayName"].alias("Comment_Author"),
        top["snippet"]["publishedAt"].alias("Comment_Published_Date"))


def _of_current(pages: DataFrame, current: DataFrame) -> DataFrame:
    return pages.join(current.select(*HARVEST), HARVEST, "left_semi")


def harvest_documents(current: DataFrame, channel_pages: DataFrame, video_pages: DataFrame,
                      thread_pages: DataFrame,
                      max_entries_per_part: int = MAX_ENTRIES_PER_PART) -> DataFrame:
    """Documents of the given harvests, in the store's layout plus harvested_at.

    ``current`` has one row per harvest with its item counts. Pages
    are restricted to those harvests and de-duplicated; every video and thread
    item becomes an entry. A channel with more than ``max_entries_per_part``
    entries is spread over several document rows by a hash of each entry's
    page position, so no row, and no group collected into one, grows without
    bound; the channel entry is always in part 0.
    """
    parts = current.select(
        *HARVEST, F.greatest(F.lit(1), F.ceil((F.col("n_videos") + F.col("n_comments"))
                                              / F.lit(max_entries_per_part))).alias("_parts"))

    def entries(pages: DataFrame, kind: str, build) -> DataFrame:
        # The entry carries its page position, so identical re-delivered pages
        # give identical entries, which the collecting set below keeps once.
        items = (_of_current(pages, current)
                 .filter(F.col("error").isNull() if kind == "m" else F.lit(True))
                 .select(*HARVEST, "request_id", "page_no", "landed_at",
                         F.posexplode("items").alias("pos", "item")))
        key = F.struct("request_id", "page_no", "landed_at", "pos").alias("k")
        return (items.join(parts, HARVEST)
                .select(*HARVEST, F.pmod(F.xxhash64("request_id", "page_no", "landed_at", "pos"),
                                             F.col("_parts")).cast("int").alias("part"),
                        F.struct(key, build(F.col("item")).alias("e")).alias(kind)))

    ch_pages = _of_current(channel_pages, current).filter(_usable(F.get(F.col("items"), 0)))
    chan = (ch_pages.groupBy(*HARVEST)
            .agg(F.min(_channel_entry(F.get(F.col("items"), 0))).alias("c"))
            .select(*HARVEST, F.lit(0).alias("part"), "c"))
    videos = entries(video_pages, "v", _video_entry)
    comments = entries(thread_pages, "m", _comment_entry)
    null = {"c": F.lit(None).cast(chan.schema["c"].dataType),
            "v": F.lit(None).cast(videos.schema["v"].dataType),
            "m": F.lit(None).cast(comments.schema["m"].dataType)}

    def widen(df: DataFrame, kind: str) -> DataFrame:
        return df.select(*HARVEST, "part",
                         *[(F.col(k) if k == kind else null[k]).alias(k) for k in ("c", "v", "m")])

    allrows = widen(chan, "c").unionByName(widen(videos, "v")).unionByName(widen(comments, "m"))
    def listed(kind: str) -> Column:
        return F.transform(F.sort_array(F.collect_set(kind)), lambda x: x["e"])

    return (allrows.groupBy(*HARVEST, "part")
            .agg(F.sort_array(F.collect_list("c")).alias("channel_details"),
                 listed("v").alias("videos_details"), listed("m").alias("comment_details")))

"""Ingest of landed API response pages into typed rows.

Every function takes the pages as read (``read_pages``: declared schema,
re-deliveries removed) and is narrow: one ``inline``/``posexplode`` generator
plus projections, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions import api_time, counter

CHANNEL_LINK_PREFIX = "https://www.youtube.com/channel/"


def _items(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per item, with its 0-based position and the named page columns."""
    return pages.select(*keep, F.posexplode("items").alias("pos", "item"))


def thumbnail_url(thumbnails: Column) -> Column:
    """URL of the high thumbnail, else medium, else default."""
    return F.coalesce(thumbnails["high"]["url"], thumbnails["medium"]["url"],
                      thumbnails["default"]["url"])


def ingest_channel_pages(channel_pages: DataFrame) -> DataFrame:
    """Typed channel rows, one per item, with the built channel link."""
    i = F.col("item")
    return _items(channel_pages, "harvested_at").select(
        i["id"].alias("channel_id"),
        "harvested_at",
        i["snippet"]["title"].alias("channel_name"),
        counter(i["statistics"]["subscriberCount"]).alias("subscription_count"),
        counter(i["statistics"]["viewCount"]).alias("channel_views"),
        counter(i["statistics"]["videoCount"]).alias("total_videos"),
        i["snippet"]["localized"]["description"].alias("channel_description"),
        i["contentDetails"]["relatedPlaylists"]["uploads"].alias("playlist_id"),
        i["snippet"]["thumbnails"]["high"]["url"].alias("profile_picture"),
        api_time(i["snippet"]["publishedAt"]).alias("joined_at"),
        F.concat(F.lit(CHANNEL_LINK_PREFIX), i["id"]).alias("youtube_link"),
    )


def uploads_playlists(channel_pages: DataFrame) -> DataFrame:
    """(channel_id, harvested_at, playlist_id) from the first item of each non-empty response."""
    first = F.get(F.col("items"), 0)
    return (channel_pages.filter(F.size("items") > 0)
            .select("channel_id", "harvested_at",
                    first["contentDetails"]["relatedPlaylists"]["uploads"].alias("playlist_id"))
            .dropDuplicates())


def ingest_playlist_items(playlist_pages: DataFrame) -> DataFrame:
    """Every listed video id in listing order (page_no, pos); duplicates kept."""
    return _items(playlist_pages, "channel_id", "harvested_at", "request_id", "page_no").select(
        "channel_id", "harvested_at", F.col("request_id").alias("playlist_id"), "page_no",
        F.col("pos").cast("int").alias("pos"),
        F.col("item")["contentDetails"]["videoId"].alias("video_id"))


def video_item_columns(i: Column) -> list[Column]:
    """Typed video columns of one API video item."""
    s, st, cd = i["snippet"], i["statistics"], i["contentDetails"]
    return [
        s["channelTitle"].alias("channel_name"),
        i["id"].alias("video_id"),
        s["title"].alias("title"),
        thumbnail_url(s["thumbnails"]).alias("thumbnail"),
        s["description"].alias("description"),
        api_time(s["publishedAt"]).alias("published_date"),
        cd["duration"].alias("duration"),
        counter(st["viewCount"]).alias("views"),
        counter(st["likeCount"]).alias("likes"),
        counter(st["commentCount"]).alias("comments"),
        counter(st["favoriteCount"]).alias("favorite_count"),
        cd["definition"].alias("definition"),
        cd["caption"].alias("caption_status"),
    ]


def ingest_video_pages(video_pages: DataFrame) -> DataFrame:
    """Typed video rows with thumbnail fallback; absent counts stay null."""
    i = F.col("item")
    cols = video_item_columns(i)
    return _items(video_pages, "harvested_at", "landed_at").select(
        i["snippet"]["channelId"].alias("channel_id"), "harvested_at", "landed_at",
        cols[0], *cols[1:])


def thread_item_columns(i: Column) -> list[Column]:
    """Typed comment columns of one comment-thread item (replies are not read)."""
    top = i["snippet"]["topLevelComment"]
    return [
        top["id"].alias("comment_id"),
        top["snippet"]["videoId"].alias("video_id"),
        top["snippet"]["textOriginal"].alias("comment_text"),
        top["snippet"]["authorDisplayName"].alias("comment_author"),
        api_time(top["snippet"]["publishedAt"]).alias("comment_published_date"),
    ]


def ingest_comment_threads(thread_pages: DataFrame) -> DataFrame:
    """One typed comment row per top-level thread; error pages give none."""
    i = F.col("item")
    return (_items(thread_pages.filter(F.col("error").isNull()), "harvested_at")
            .select(i["snippet"]["channelId"].alias("channel_id"), "harvested_at",
                    *thread_item_columns(i)))

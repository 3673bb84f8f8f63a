"""Declared schemas of landed pages, stored documents and warehouse tables.

Inside API items every leaf is a string, counters and times included; the
jobs type them once, when flattening. Reading with these schemas (never by
inference) keeps a reader stable when a batch happens to lack a field.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_ERROR = "error STRUCT<code: INT, errors: ARRAY<STRUCT<reason: STRING>>>"


def _page(items: str) -> str:
    return (
        "channel_id STRING, harvested_at TIMESTAMP, request_id STRING, page_no INT, "
        f"items ARRAY<{items}>, {_ERROR}, landed_at TIMESTAMP")


CHANNEL_ITEM = (
    "STRUCT<id: STRING, "
    "snippet: STRUCT<title: STRING, publishedAt: STRING, "
    "localized: STRUCT<description: STRING>, "
    "thumbnails: STRUCT<high: STRUCT<url: STRING>>>, "
    "statistics: STRUCT<subscriberCount: STRING, viewCount: STRING, videoCount: STRING>, "
    "contentDetails: STRUCT<relatedPlaylists: STRUCT<uploads: STRING>>>")

PLAYLIST_ITEM = "STRUCT<contentDetails: STRUCT<videoId: STRING>>"

VIDEO_ITEM = (
    "STRUCT<id: STRING, "
    "snippet: STRUCT<channelTitle: STRING, channelId: STRING, title: STRING, "
    "description: STRING, publishedAt: STRING, "
    "thumbnails: STRUCT<high: STRUCT<url: STRING>, medium: STRUCT<url: STRING>, "
    "default: STRUCT<url: STRING>>>, "
    "statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING, "
    "favoriteCount: STRING>, "
    "contentDetails: STRUCT<duration: STRING, definition: STRING, caption: STRING>>")

THREAD_ITEM = (
    "STRUCT<id: STRING, "
    "snippet: STRUCT<channelId: STRING, videoId: STRING, "
    "topLevelComment: STRUCT<id: STRING, snippet: STRUCT<videoId: STRING, "
    "textOriginal: STRING, authorDisplayName: STRING, publishedAt: STRING>>, "
    "totalReplyCount: STRING>>")

CHANNEL_PAGES = _page(CHANNEL_ITEM)
PLAYLIST_PAGES = _page(PLAYLIST_ITEM)
VIDEO_PAGES = _page(VIDEO_ITEM)
THREAD_PAGES = _page(THREAD_ITEM)

PAGE_SCHEMAS = {
    "channel_pages": CHANNEL_PAGES,
    "playlist_pages": PLAYLIST_PAGES,
    "video_pages": VIDEO_PAGES,
    "thread_pages": THREAD_PAGES,
}

# Columns that identify one landed page. Identical re-deliveries share them.
PAGE_KEY = ["channel_id", "harvested_at", "request_id", "page_no", "landed_at"]

# Stored document entries, spelled as the store keeps them (mixed case).
DOC_CHANNEL_FIELDS = [
    "channel_name", "channel_id", "subscription_count", "channel_views", "Total_Videos",
    "channel_description", "playlist_id", "profile_picture", "joined_at", "youtube_link"]
DOC_VIDEO_FIELDS = [
    "Channel_Name", "Channel_Id", "Video_Id", "Title", "Thumbnail", "Description",
    "Published_Date", "Duration", "Views", "Likes", "Comments", "Favorite_Count",
    "Definition", "Caption_Status"]
DOC_COMMENT_FIELDS = [
    "Channel_ID", "Comment_ID", "Video_ID", "Comment_Text", "Comment_Author",
    "Comment_Published_Date"]


def _strings(fields: list[str]) -> str:
    return "STRUCT<" + ", ".join(f"{f}: STRING" for f in fields) + ">"


DOC_CHANNEL_ENTRY = _strings(DOC_CHANNEL_FIELDS)
DOC_VIDEO_ENTRY = _strings(DOC_VIDEO_FIELDS)
DOC_COMMENT_ENTRY = _strings(DOC_COMMENT_FIELDS)

CHANNEL_DOCS = (
    "channel_id STRING, part INT, "
    f"channel_details ARRAY<{DOC_CHANNEL_ENTRY}>, "
    f"videos_details ARRAY<{DOC_VIDEO_ENTRY}>, "
    f"comment_details ARRAY<{DOC_COMMENT_ENTRY}>")

CHANNEL_REQUESTS = (
    "request_id BIGINT, requested_at TIMESTAMP, action STRING, "
    "channel_id STRING, channel_name STRING")

LEXICON = "word STRING, kind STRING, weight DECIMAL(6,3)"

# Typed warehouse tables.
CHANNELS = (
    "channel_id STRING, channel_name STRING, subscription_count BIGINT, "
    "channel_views BIGINT, total_videos BIGINT, channel_description STRING, "
    "playlist_id STRING, profile_picture STRING, joined_at TIMESTAMP, youtube_link STRING")
VIDEOS = (
    "video_id STRING, channel_name STRING, channel_id STRING, title STRING, "
    "thumbnail STRING, description STRING, published_date TIMESTAMP, duration STRING, "
    "views BIGINT, likes BIGINT, comments BIGINT, favorite_count BIGINT, "
    "definition STRING, caption_status STRING, duration_seconds BIGINT, "
    "duration_seconds_legacy BIGINT")
COMMENTS = (
    "channel_id STRING, comment_id STRING, video_id STRING, comment_text STRING, "
    "comment_author STRING, comment_published_date TIMESTAMP")


def struct_type(ddl: str) -> StructType:
    """Parse a column-list DDL string into a StructType."""
    return StructType.fromDDL(ddl)

"""Small landed pages built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from channelhouse import schemas

H1 = dt.datetime(2026, 3, 1, 10, 0, 0)
H2 = dt.datetime(2026, 4, 1, 10, 0, 0)


def err(code, *reasons):
    return {"code": code, "errors": [{"reason": r} for r in reasons]}


def page(channel, harvested, request, page_no, items, error=None, landed=None):
    return {"channel_id": channel, "harvested_at": harvested, "request_id": request,
            "page_no": page_no, "items": items, "error": error,
            "landed_at": landed or harvested + dt.timedelta(seconds=5 + page_no)}


def channel_item(cid, title="Chan", uploads="UU1", high="http://img/c"):
    return {"id": cid, "snippet": {"title": title, "publishedAt": "2015-12-31T18:30:00Z",
                                   "localized": {"description": "about"},
                                   "thumbnails": {"high": {"url": high} if high else None}},
            "statistics": {"subscriberCount": "1000", "viewCount": "12", "videoCount": "2"},
            "contentDetails": {"relatedPlaylists": {"uploads": uploads}}}


def video_item(vid, cid, views="100", likes="5", high=None, medium=None, default="http://d",
               duration="PT1M", title="T"):
    def th(u):
        return {"url": u} if u else None
    return {"id": vid, "snippet": {"channelTitle": "Chan", "channelId": cid, "title": title,
                                   "description": "desc", "publishedAt": "2024-05-01T12:00:00Z",
                                   "thumbnails": {"high": th(high), "medium": th(medium),
                                                  "default": th(default)}},
            "statistics": {"viewCount": views, "likeCount": likes, "commentCount": None,
                           "favoriteCount": "0"},
            "contentDetails": {"duration": duration, "definition": "hd", "caption": "false"}}


def thread_item(cmt, vid, cid, text="good"):
    return {"id": cmt, "snippet": {"channelId": cid, "videoId": vid,
                                   "topLevelComment": {"id": cmt, "snippet": {
                                       "videoId": vid, "textOriginal": text,
                                       "authorDisplayName": "@a",
                                       "publishedAt": "2024-05-02T00:00:00Z"}},
                                   "totalReplyCount": "2"}}


def frames(spark, channel=(), playlist=(), video=(), thread=()):
    return [spark.createDataFrame(list(rows), schemas.PAGE_SCHEMAS[t])
            for rows, t in ((channel, "channel_pages"), (playlist, "playlist_pages"),
                            (video, "video_pages"), (thread, "thread_pages"))]

import pytest
from pyspark.sql import functions as F

from channelhouse.operators import harvest as H
from channelhouse.operators.warehouse import flatten_comments, flatten_videos
from channelhouse.sources import pages as P
from pages_builder import (H1, H2, channel_item, err, frames, page, thread_item,
                           video_item)


@pytest.fixture(scope="module")
def pages(spark):
    ch = [page("UC1", H1, "UC1", 0, [channel_item("UC1")]),
          page("UC1", H1, "UC1", 0, [channel_item("UC1")]),          # re-delivered
          page("UC1", H2, "UC1", 0, [channel_item("UC1")]),
          page("UC2", H1, "UC2", 0, [channel_item("UC2")]),
          page("UC3", H1, "UC3", 0, []),                              # unknown channel
          page("UC4", H1, "UC4", 0, [channel_item("UC4", uploads=None)]),
          page("UC5", H1, "UC5", 0, [channel_item("UC5")])]
    pl = [page("UC1", H1, "UU1", 0, [{"contentDetails": {"videoId": f"v{i}"}} for i in range(50)]),
          page("UC1", H1, "UU1", 1, [{"contentDetails": {"videoId": "v0"}}])]
    vi = [page("UC1", H1, "v1", 0, [video_item("v1", "UC1", high="http://h", medium="http://m")]),
          page("UC1", H1, "v1", 0, [video_item("v1", "UC1", high="http://h", medium="http://m")]),
          page("UC1", H1, "v2", 0, [video_item("v2", "UC1", likes=None)]),
          page("UC1", H1, "v3", 0, []),
          page("UC1", H2, "v1", 0, [video_item("v1", "UC1", views="200")]),
          page("UC5", H1, "v9", 0, [video_item("v9", "UC5", views=None)])]
    th = [page("UC1", H1, "v1", 0, [thread_item("c1", "v1", "UC1"), thread_item("c2", "v1", "UC1")]),
          page("UC1", H1, "v1", 1, [thread_item("c3", "v1", "UC1", text="bad")]),
          page("UC1", H1, "v2", 0, None, err(403, "commentsDisabled")),
          page("UC1", H2, "v1", 0, None, err(403, "quotaExceeded")),
          page("UC2", H1, "v7", 0, [thread_item("c7", "v7", "UC2")]),
          page("UC2", H1, "v7", 1, None, err(500)),
          page("UC2", H1, "v8", 0, None, err(403, "commentsDisabled")),
          page("UC2", H1, "v8", 2, None, err(404, "videoNotFound"))]
    return frames(spark, ch, pl, vi, th)


def test_triage(spark, pages):
    got = {(r.channel_id, r.video_id): (r.code, r.reason, r.outcome)
           for r in H.triage_comment_errors(pages[3]).collect()}
    assert got == {("UC1", "v2"): (403, "commentsDisabled", "skipped"),
                   ("UC1", "v1"): (403, "quotaExceeded", "failed"),
                   ("UC2", "v7"): (500, None, "failed"),
                   ("UC2", "v8"): (404, "videoNotFound", "failed")}


def test_outcomes(spark, pages):
    got = {(r.channel_id, r.harvested_at): (r.accepted, r.reason, r.n_videos, r.n_comments)
           for r in H.harvest_outcomes(*pages).collect()}
    assert got == {("UC1", H1): (True, None, 2, 3),
                   ("UC1", H2): (False, "comment_error", 1, 0),
                   ("UC2", H1): (False, "comment_error", 0, 1),
                   ("UC3", H1): (False, "unknown_channel", 0, 0),
                   ("UC4", H1): (False, "unknown_channel", 0, 0),
                   ("UC5", H1): (False, "missing_field", 1, 0)}
    latest = {r.channel_id: (r.harvested_at, r.superseded)
              for r in H.latest_good_harvest(H.harvest_outcomes(*pages)).collect()}
    assert latest == {"UC1": (H1, 1)}


def test_ingest(spark, pages):
    items = P.ingest_playlist_items(pages[1].dropDuplicates())
    assert items.count() == 51
    videos = {r.video_id: r for r in P.ingest_video_pages(pages[2].dropDuplicates()).collect()
              if r.harvested_at == H1}
    assert videos["v1"].thumbnail == "http://h"
    assert videos["v2"].thumbnail == "http://d" and videos["v2"].likes is None
    comments = P.ingest_comment_threads(pages[3].dropDuplicates())
    assert sorted(r.comment_id for r in comments.filter(F.col("channel_id") == "UC1").collect()) \
        == ["c1", "c2", "c3"]
    ch = P.ingest_channel_pages(pages[0].dropDuplicates()).filter("channel_id = 'UC1'").collect()
    assert len(ch) == 2 and ch[0].youtube_link.endswith("/channel/UC1")


@pytest.mark.parametrize("max_per_part", [1, 2, 10_000])
def test_documents_round_trip(spark, pages, max_per_part):
    """Flattening the assembled documents gives back the ingested rows, for any split."""
    current = H.current_harvests(H.harvest_outcomes(*pages))
    docs = H.harvest_documents(current, pages[0], pages[2], pages[3], max_per_part)
    assert docs.filter("size(channel_details) > 0").count() == 1
    videos = sorted(r.video_id for r in flatten_videos(docs, ["video_id"]).collect())
    assert videos == ["v1", "v2"]
    comments = sorted(r.comment_id for r in flatten_comments(docs, ["comment_id"]).collect())
    assert comments == ["c1", "c2", "c3"]
    if max_per_part == 1:
        assert docs.count() > 1

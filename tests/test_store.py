import pytest
from pyspark.sql import functions as F

from channelhouse import schemas
from channelhouse.operators import harvest as H
from channelhouse.operators import store as S
from channelhouse.operators import warehouse as W
from channelhouse.session import new_work_dir
from channelhouse.sources.versioned import NoVersion, current_version, publish, read_current
from pages_builder import H1, channel_item, frames, page, thread_item, video_item


def _doc(cid, name, videos, comments=(), part=0):
    ch = [{f: None for f in schemas.DOC_CHANNEL_FIELDS} | {"channel_id": cid, "channel_name": name}]
    vs = [{f: None for f in schemas.DOC_VIDEO_FIELDS} | {"Video_Id": v, "Channel_Id": cid,
                                                         "Channel_Name": name, "Views": "1"}
          for v in videos]
    cs = [{f: None for f in schemas.DOC_COMMENT_FIELDS} | {"Comment_ID": c, "Channel_ID": cid}
          for c in comments]
    return {"channel_id": cid, "part": part, "channel_details": ch if part == 0 else [],
            "videos_details": vs, "comment_details": cs}


def test_upsert_replaces_whole_channel_and_is_idempotent(spark):
    store = spark.createDataFrame([_doc("UC1", "Chan", ["a", "b"], ["x"]),
                                   _doc("UC1", "Chan", ["z"], part=1),
                                   _doc("UC9", "Other", ["q"])], schemas.CHANNEL_DOCS)
    pages = frames(spark,
                   channel=[page("UC1", H1, "UC1", 0, [channel_item("UC1")])],
                   video=[page("UC1", H1, "b", 0, [video_item("b", "UC1")]),
                          page("UC1", H1, "c", 0, [video_item("c", "UC1")])],
                   thread=[page("UC1", H1, "b", 0, [thread_item("y", "b", "UC1")])])
    current = H.current_harvests(H.harvest_outcomes(*pages))
    fresh = H.harvest_documents(current, pages[0], pages[2], pages[3])
    merged = S.replace_channels(store, fresh)
    videos = {(r.channel_id, r.video_id) for r in W.flatten_videos(merged).collect()}
    assert videos == {("UC1", "b"), ("UC1", "c"), ("UC9", "q")}
    again = S.replace_channels(merged, fresh)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    report = {r.channel_id: (r.source, r.n_videos, r.n_comments)
              for r in S.upsert_report(current, store).collect()}
    assert report == {"UC1": ("harvest", 2, 1), "UC9": ("store", 1, 0)}


def test_delete_matches_channel_or_video_names_exactly(spark):
    store = spark.createDataFrame([_doc("UC1", "Chan", ["a"]), _doc("UC2", "Two", ["b"]),
                                   _doc("UC3", "chan", ["c"])], schemas.CHANNEL_DOCS)
    # UC2 has a video entry carrying the name "Chan" too.
    extra = spark.createDataFrame([_doc("UC2", "Two", [], part=1)], schemas.CHANNEL_DOCS)
    extra = extra.withColumn("videos_details", F.array(F.struct(
        *[F.lit("Chan" if f == "Channel_Name" else None).cast("string").alias(f)
          for f in schemas.DOC_VIDEO_FIELDS])))
    store = store.unionByName(extra)
    requests = spark.createDataFrame(
        [(1, None, "delete", None, "Chan"), (2, None, "delete", None, "Nobody ")],
        schemas.CHANNEL_REQUESTS)
    names = S.delete_names(requests)
    report = {(r.channel_name, r.channel_id)
              for r in S.delete_snapshots_report(names, S.matched_documents(names, store)).collect()}
    assert report == {("Chan", "UC1"), ("Chan", "UC2"), ("Nobody ", None)}


def test_failed_build_keeps_previous_version(spark):
    root = f"{new_work_dir(spark, 'test')}/warehouse"
    with pytest.raises(NoVersion):
        current_version(spark, root)
    good = spark.createDataFrame([_doc("UC1", "Chan", ["a"])], schemas.CHANNEL_DOCS)
    publish(spark, root, W.build_tables(good))
    first = current_version(spark, root)
    bad = spark.createDataFrame([_doc("UC1", "Chan", ["a", "a"]), _doc("UC2", "B", [None])],
                                schemas.CHANNEL_DOCS)
    with pytest.raises(W.KeyViolation):
        publish(spark, root, W.build_tables(bad))
    assert current_version(spark, root) == first
    assert read_current(spark, root, "videos").count() == 1
    found = {(r.table_name, r.key_value): r.occurrences for r in
             W.key_violations(W.flatten_channels(bad), W.flatten_videos(bad)).collect()}
    assert found == {("videos", "a"): 2, ("videos", None): 1}

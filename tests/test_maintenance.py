"""Jobs that change the store and the warehouse, run over small made-up tables."""

import datetime as dt

import pytest

from channelhouse import schemas
from channelhouse.operators import store as S
from channelhouse.plans import harvest
from channelhouse.plans.home import ChannelHome
from channelhouse.session import new_work_dir
from pages_builder import H1, H2, channel_item, frames, page, thread_item, video_item
from test_store import _doc

TABLES = ["channel_pages", "playlist_pages", "video_pages", "thread_pages"]


@pytest.fixture
def folder(spark):
    """UC1 'Old' is stored and renamed 'New' by its harvest; UC2 is new; UC3 lists a video twice."""
    path = new_work_dir(spark, "test-tables")
    pages = frames(
        spark,
        channel=[page("UC1", H1, "UC1", 0, [channel_item("UC1", "New")]),
                 page("UC2", H2, "UC2", 0, [channel_item("UC2", "Two")]),
                 page("UC3", H2, "UC3", 0, [channel_item("UC3", "Three")])],
        video=[page("UC1", H1, "a", 0, [video_item("a", "UC1")]),
               page("UC2", H2, "b", 0, [video_item("b", "UC2")]),
               page("UC3", H2, "c", 0, [video_item("c", "UC3")]),
               page("UC3", H2, "c", 1, [video_item("c", "UC3")])],
        thread=[page("UC1", H1, "a", 0, [thread_item("m", "a", "UC1")])])
    for name, rows in zip(TABLES, pages):
        rows.write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([_doc("UC1", "Old", ["a", "z"]), _doc("UC9", "Nine", ["q"], ["y"])],
                          schemas.CHANNEL_DOCS).write.parquet(f"{path}/channel_docs.parquet")
    return path


def _ask(spark, folder, *requests):
    """Log (action, channel id or name) pairs, a minute apart, and carry them out."""
    rows = [(n, dt.datetime(2026, 5, 1, 0, n), action, what if action == "add" else None,
             what if action == "delete" else None) for n, (action, what) in enumerate(requests)]
    spark.createDataFrame(rows, schemas.CHANNEL_REQUESTS).write.parquet(f"{folder}/channel_requests.parquet")
    home = f"{folder}/home"
    report = harvest.apply_channel_requests(spark, folder, home).orderBy("request_id").collect()
    place = _home(spark, folder)
    left = {r.channel_id for r in place.store().collect()}
    assert left == {r.document_id for r in place.table("channels").collect()}
    return [r.outcome for r in report], left


def _home(spark, folder):
    return ChannelHome(spark, f"{folder}/home", spark.read.parquet(f"{folder}/channel_docs.parquet"))


def test_delete_before_add_finds_nothing(spark, folder):
    assert _ask(spark, folder, ("delete", "Two"), ("add", "UC2")) == (
        ["no_match", "inserted"], {"UC1", "UC2", "UC9"})


def test_old_name_is_gone_after_refresh(spark, folder):
    assert _ask(spark, folder, ("add", "UC1"), ("delete", "Old"), ("add", "nobody")) == (
        ["refreshed", "no_match", "unknown"], {"UC1", "UC9"})


def test_repeated_delete_and_new_add(spark, folder):
    # The fresh document's videos still carry the channel title "Chan".
    assert _ask(spark, folder, ("delete", "Old"), ("delete", "Old"), ("add", "UC1"), ("delete", "New"),
                ("add", "UC3"), ("delete", "Nine")) == (
        ["deleted", "no_match", "inserted", "deleted", "rejected", "deleted"], set())


def test_store_lasts_between_runs_and_only_changes_are_written(spark, folder):
    home = f"{folder}/home"
    new = {r.channel_id: r.status for r in harvest.harvest_new_channels(spark, folder, home).collect()}
    assert new == {"UC2": "inserted", "UC3": "inserted"}
    assert {r.channel_id: r.refreshed for r in harvest.refresh_known_channels(
        spark, folder, home).collect()} == {"UC1": True, "UC2": True, "UC3": True, "UC9": False}
    before = sorted(map(tuple, _home(spark, folder).store().collect()))
    harvest.upsert_channel_store(spark, folder, home)
    assert sorted(map(tuple, _home(spark, folder).store().collect())) == before
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{home}/channels/*/channel_docs")
    times = {r.channel_id: r["count"] for r in written.groupBy("channel_id").count().collect()}
    # Documents are copied once; the same harvests are loaded once.
    assert times == {"UC1": 2, "UC2": 1, "UC3": 1, "UC9": 1}


def test_monthly_runs(spark, folder):
    got = [tuple(r) for r in harvest.monthly_store_runs(spark, folder, f"{folder}/home").collect()]
    assert got == [(dt.date(2026, 3, 1), 0, 0, 1, 2, 2, 2, True),
                   (dt.date(2026, 4, 1), 1, 1, 0, 3, 3, 2, True)]


def test_refresh_changes(spark, folder):
    got = {(r.channel_id, r.video_id): r.change for r in harvest.refresh_changes(spark, folder).collect()}
    assert got == {("UC1", "a"): "kept", ("UC1", "z"): "removed"}

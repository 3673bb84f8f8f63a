"""The lasting store and warehouse over several runs, and reports read from them."""

import os

import pytest
from pyspark.sql import functions as F

from channelhouse import schemas
from channelhouse.operators import warehouse as W
from channelhouse.plans import home as home_module
from channelhouse.plans import menu, questions, reports
from channelhouse.plans.home import ChannelHome
from channelhouse.session import new_work_dir
from channelhouse.sources.versioned import history
from test_store import _doc


def _docs(spark, *docs):
    return spark.createDataFrame(list(docs), schemas.CHANNEL_DOCS)


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "channel_id string")


def _same_as_rebuilt(place):
    rebuilt = W.keyed_tables(place.store())
    return all(sorted(map(str, place.table(n).collect())) == sorted(map(str, rebuilt[n].collect())) for n in rebuilt)


@pytest.fixture
def place(spark):
    exported = _docs(spark, _doc("UC1", "One", ["a", "b"], ["x"]), _doc("UC2", "Two", ["c"], ["y"]))
    place = ChannelHome(spark, new_work_dir(spark, "test-home"), exported)
    place.rebuild_warehouse()
    return place


def test_store_and_warehouse_change_together(spark, place, monkeypatch):
    monkeypatch.setattr(home_module, "MOST_CHANGES", 3)
    later = ChannelHome(spark, place.root.removesuffix("/channels"))  # needs no export any more
    later.change(_docs(spark, _doc("UC1", "One", ["a"]), _doc("UC3", "Three", ["d"])), _ids(spark, "UC1", "UC3"))
    assert _same_as_rebuilt(later)
    later.change(_docs(spark), _ids(spark, "UC2", "nobody"))
    assert _same_as_rebuilt(later)
    assert {r.document_id for r in later.table("videos").collect()} == {"UC1", "UC3"}
    later.change(_docs(spark, _doc("UC2", "Two", ["e"])), _ids(spark, "UC2"))
    newest = history(spark, later.root)[-1]
    assert all(held.replaced is None for held in newest.values())  # written whole again
    assert _same_as_rebuilt(later)


def test_warehouse_catches_up_after_a_repeated_key(spark, place):
    twice = _docs(spark, _doc("UC1", "One", ["a", "a"]))
    with pytest.raises(W.KeyViolation):
        place.change(twice, twice)
    assert place.store().where("channel_id = 'UC1'").first().videos_details[1].Video_Id == "b"
    assert not place.change(twice, twice, strict=False)
    assert {r.video_id for r in place.table("videos").collect()} == {"a", "b", "c"}
    gone = _ids(spark, "UC2")
    place.change_rows({"videos": place.table("videos").limit(0)}, gone)
    assert {r.video_id for r in place.table("videos").collect()} == {"a", "b"}
    once = _docs(spark, _doc("UC3", "Three", ["d"]))
    assert not place.change(once, once, strict=False)
    right = _docs(spark, _doc("UC1", "One", ["f"]))
    assert place.change(right, right)
    assert {r.video_id for r in place.table("videos").collect()} == {"f", "d"}


def test_statements_read_only_what_they_name(spark, data_root, capsys):
    folder, home = os.path.join(data_root, "sf0.001"), new_work_dir(spark, "test-home")
    got = questions.query_warehouse(
        spark, folder, "select channel_id, count(*) as n from videos where duration_seconds > :least group by 1",
        home, least=120)
    want = W.flatten_videos(spark.read.parquet(f"{folder}/channel_docs.parquet")).where(
        "duration_seconds > 120").groupBy("channel_id").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    got.explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<channel_id:string,duration_seconds:bigint>" in plan
    assert "GreaterThan(duration_seconds,120)" in plan
    reports.top_long_by_views(spark, ChannelHome(spark, home).warehouse(), channel_id="UC").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(duration_seconds,120)" in plan and "EqualTo(document_id,UC)" in plan


def test_menu_reports_equal_the_reports_by_themselves(spark, data_root):
    folder, home = os.path.join(data_root, "sf0.001"), new_work_dir(spark, "test-home")
    counts = {(r.report, r.reading): r.row_count for r in menu.publish_menu_reports(spark, folder, home).collect()}
    assert len(counts) == 31
    docs = spark.read.parquet(f"{folder}/channel_docs.parquet")
    for reading in menu.READINGS:
        tables = W.Warehouse(docs, reading)
        for name in ("channel_short_videos", "top_long_by_likes", "avg_duration_by_channel"):
            want = sorted(map(str, getattr(reports, name)(spark, tables).collect()))
            assert sorted(map(str, menu.published_report(spark, home, name, reading).collect())) == want
            assert counts[name, reading] == len(want)
    listed = menu.published_report(spark, home, "videos_in_month")
    month = listed.groupBy("year", "month").count().orderBy(F.desc("count")).first()
    one = reports.videos_in_month(spark, folder, month=month.month, year=month.year)
    chosen = listed.where((F.col("year") == month.year) & (F.col("month") == month.month)).drop("year", "month")
    assert sorted(map(str, chosen.collect())) == sorted(map(str, one.collect()))
    year = listed.agg(F.max("year")).first()[0]
    by_year = menu.published_report(spark, home, "long_videos_in_year").where(F.col("upload_year") == year)
    assert by_year.count() == reports.long_videos_in_year(spark, folder, year=year).count()

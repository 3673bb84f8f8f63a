"""Loading JSON Lines: what comes back, and what is set apart."""

from pyspark.sql import functions as F

from channelhouse import schemas
from channelhouse.session import new_work_dir
from channelhouse.sources.json_lines import BROKEN, load_json_lines, loaded_lines
from channelhouse.sources.tables import read_table, table_path
from pages_builder import H1, err, frames, page, thread_item, video_item
from test_store import _doc


def test_lines_come_back_as_the_rows_they_were(spark):
    work = new_work_dir(spark, "test-json")
    _, _, video, thread = frames(
        spark, video=[page("UC1", H1, "a", 0, [video_item("a", "UC1", title="two\nlines \"é\"", likes=None)]),
                      page("UC1", H1, "b", 0, []), page("UC1", H1, "c", 0, None), page("UC1", H1, "c", 0, None)],
        thread=[page("UC1", H1, "a", 0, None, err(403, "commentsDisabled")),
                page("UC2", H1, "a", 1, [thread_item("m", "a", "UC2"), None])])
    docs = spark.createDataFrame([_doc("UC1", "One", ["a", "b"], ["x"])], schemas.CHANNEL_DOCS)
    tables = {"video_pages": video, "thread_pages": thread, "channel_docs": docs}
    # Made-up damage: a line cut short, one of another shape, one that is no JSON, and a blank one.
    damaged = ['{"channel_id":"UC1","items":[', '{"channel_id":"UC1","items":"none"}', "<html>", " "]
    for name, table in tables.items():
        line = F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"})
        table.select(line).write.text(f"{work}/in/{name}")
    spark.createDataFrame([(d,) for d in damaged], "value string").write.mode("append").text(f"{work}/in/video_pages")
    load_json_lines(spark, {name: f"{work}/in/{name}" for name in tables}, f"{work}/out")
    for name, table in tables.items():
        assert sorted(map(str, read_table(spark, f"{work}/out", name).collect())) == sorted(map(str, table.collect()))
    broken = spark.read.parquet(table_path(f"{work}/out", BROKEN))
    assert {tuple(r) for r in broken.collect()} == {("video_pages", line) for line in damaged[:3]}
    counts = {tuple(r) for r in loaded_lines(spark, list(tables), f"{work}/out").collect()}
    assert counts == {
        ("video_pages", "UC1", H1, 4, 1), ("video_pages", None, None, 3, 0), ("thread_pages", "UC1", H1, 1, 0),
        ("thread_pages", "UC2", H1, 1, 2), ("thread_pages", None, None, 0, 0), ("channel_docs", "UC1", None, 1, 3),
        ("channel_docs", None, None, 0, 0)}

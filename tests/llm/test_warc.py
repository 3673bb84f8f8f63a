import gzip
import hashlib

from pyspark.sql import functions as F

from channelhouse.llm import warc
from channelhouse.session import new_work_dir

LONG = "<p>" + "word é 漢字 " * 20
ROWS = [(5, "http://a/1", LONG), (3, "http://a/2", LONG), (9, None, LONG), (None, "http://a/3", LONG),
        (1, "http://b/ x\r\nWARC-Type: no", None), (2, "http://b/2", ""), (4, "http://b/3", "same"), (6, "", "same"),
        (7, "http://b/4", "x" * 99), (8, "http://b/4", "x" * 99), (10, "http://b/5", "\r\n\r\nWARC/1.1\r\n\r\n" * 9),
        (11, "http://b/6", "y" * 100), (12, "http://b/6", "y" * 100), (13, "http://c", "long text " * 300_000)]


def _pages(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")


def _expected():
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        same = [i for i, _, other in ROWS if i is not None and (other or "") == (html or "")]
        first = min(same) if len(payload) >= 100 and min(same) != page_id else None
        yield (page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if first else "response", first)


def test_pages_come_back_from_their_archives(spark):
    index = warc.write_archives(_pages(spark), new_work_dir(spark, "test"))
    got = warc.read_records(index).withColumns(
        {"page_id": warc.page_of(F.col("record_id")), "first": warc.page_of(F.col("refers_to"))}).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.first) for r in got} == set(_expected())
    texts = {i: html or "" for i, _, html in ROWS}
    assert all(r.payload.decode() == texts[r.page_id] for r in got if r.record_type == "response")
    assert {r.url for r in got if r.page_id == 1} == {"http://b/%20x%0D%0AWARC-Type:%20no"}


def test_chosen_records_are_read_by_their_ranges(spark):
    index = warc.write_archives(_pages(spark), new_work_dir(spark, "test"))
    got = warc.read_records(index.where("url like 'http://b/%' and record_type = 'response'")).collect()
    assert sorted(warc_id.split(":")[2] for warc_id in (r.record_id for r in got)) == sorted("1 2 4 7 8 10 11".split())
    for row in index.where("url = 'http://b/3'").collect():
        with open(row.file.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            assert gzip.decompress(file.read(row.length)).endswith(b"\r\n\r\nsame\r\n\r\n")


def test_archives_without_an_index_are_scanned(spark):
    folder = new_work_dir(spark, "test")
    index = warc.write_archives(_pages(spark), folder)
    found = warc.index_archives(spark, f"{folder}/archives")
    path = F.regexp_replace("file", "^file:/+", "/")
    known = ["offset", "length", "record_id", "record_type", "digest"]
    rows = [sorted(map(str, df.select(path, *known).collect())) for df in (index, found)]
    assert rows[0] == rows[1] and len(rows[0]) == len(ROWS)


def test_repeated_rows_and_empty_tables(spark):
    twice = warc.read_records(warc.write_archives(_pages(spark, ROWS[:2] * 2), new_work_dir(spark, "test"))).collect()
    assert sorted(r.record_type for r in twice) == ["response", "response", "revisit", "revisit"]
    assert warc.read_records(warc.write_archives(_pages(spark, []), new_work_dir(spark, "test"))).count() == 0

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from channelhouse.functions import (
    api_time, counter, duration_minutes, hour_label, india_date_label,
    iso_seconds, legacy_seconds, length_class, weekday_name, weekday_no)

DURATIONS = [
    # text, legacy seconds, legacy class, iso seconds, iso class
    ("PT0S", 0, "short", 0, "short"),
    ("PT1M", 60, "short", 60, "short"),
    ("PT1M1S", 61, "mid", 61, "mid"),
    ("PT2M", 120, "mid", 120, "mid"),
    ("PT2M1S", 121, "long", 121, "long"),
    ("PT1H", 0, "short", 3600, "long"),
    ("PT1H2M3S", 0, "short", 3723, "long"),
    ("P1DT2H3M4S", None, None, 93784, "long"),
    ("P0D", None, None, None, None),
    ("PTjunk", 0, "short", None, None),
    ("PT1M\n", 60, "short", None, None),
    ("junk", None, None, None, None),
    (None, None, None, None, None),
]


def test_durations_both_readings(spark):
    df = spark.createDataFrame([(d[0],) for d in DURATIONS], "d string")
    got = df.select(
        "d", legacy_seconds("d").alias("ls"), length_class(legacy_seconds("d")).alias("lc"),
        iso_seconds("d").alias("s"), length_class(iso_seconds("d")).alias("c")).collect()
    assert [tuple(r) for r in got] == DURATIONS


def test_duration_minutes(spark):
    df = spark.createDataFrame([("PT1H30S",), ("P0D",), ("PT90S",), ("bad",)], "d string")
    got = [r[0] for r in df.select(duration_minutes("d")).collect()]
    assert got == [60.5, 0.0, 1.5, None]


def test_counters_and_times(spark):
    rows = [("12", "2024-03-05T12:00:00Z"), (" 12", "2024-03-05T12:00:00.123456Z"),
            ("007", "2024-03-05T12:00:00.1234567Z"), ("-1", "2024-02-30T12:00:00Z"),
            ("99999999999999999999", "2024-03-05 12:00:00Z"), (None, None)]
    df = spark.createDataFrame(rows, "c string, t string")
    got = df.select(counter("c").alias("n"), api_time("t").cast("string").alias("ts")).collect()
    assert [tuple(r) for r in got] == [
        (12, "2024-03-05 12:00:00"), (None, "2024-03-05 12:00:00.123456"),
        (7, None), (None, None), (None, None), (None, None)]


def test_calendar_labels(spark):
    df = spark.createDataFrame([("2024-03-04T13:15:00Z",), ("2024-03-10T00:15:00Z",),
                                ("2024-03-05T12:15:00Z",)], "t string")
    ts = api_time("t")
    got = df.select(hour_label(ts), weekday_name(ts), weekday_no(ts)).collect()
    assert [tuple(r) for r in got] == [("01 PM", "Monday", 0), ("12 AM", "Sunday", 6),
                                       ("12 PM", "Tuesday", 1)]


@pytest.mark.parametrize("text,label", [("2015-12-31T18:30:00Z", "Jan 01, 2016"),
                                        ("2015-12-31T18:29:59Z", "Dec 31, 2015")])
def test_join_date_in_india_time(spark, text, label):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(india_date_label(api_time("t"))).collect()[0][0] == label


def test_decimal_threshold_is_exact():
    assert Decimal("0.05") * 3 == Decimal("0.15")


def test_final_line_break_is_no_counter_or_time(spark):
    df = spark.createDataFrame([("12\n", "2024-01-01T00:00:00Z\n"), ("12", "2024-01-01T00:00:00Z")],
                               "n string, t string")
    got = df.select(counter("n"), api_time("t").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(None, False), (12, True)]

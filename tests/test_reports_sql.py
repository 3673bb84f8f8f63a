"""Every report job against its reference SQL, on the scaled and the odd tables."""

import contextlib
import io

import pytest

from channelhouse.plans import reports, reports_sql
from compare import assert_same, data_dir, duckdb_rows

EXACT = [n for n in dir(reports_sql)
         if n.isupper() and not n.startswith("_")
         and n not in ("WAREHOUSE", "SCORED") and not n.startswith("APPROX")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_report_matches_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same(getattr(reports, name.lower())(spark, d), getattr(reports_sql, name), d)


def test_distinct_commenters_within_five_percent(spark):
    d = data_dir("sf0.01")
    got = {r.channel_id: r.distinct_authors
           for r in reports.approx_distinct_commenters(spark, d).collect()}
    _, exact = duckdb_rows(reports_sql.APPROX_DISTINCT_COMMENTERS, d)
    assert set(got) == {r[0] for r in exact}
    for channel, n in exact:
        assert abs(got[channel] - n) <= 0.05 * n


def test_view_percentiles_within_rank_tolerance(spark):
    d = data_dir("sf0.01")
    views = {}
    for r in reports.warehouse(spark, d).videos("channel_id", "views").collect():
        if r.views is not None:
            views.setdefault(r.channel_id, []).append(r.views)
    for r in reports.approx_view_percentiles(spark, d).collect():
        vs = views[r.channel_id]
        assert r.n == len(vs)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in vs
            assert sum(v <= x for v in vs) >= (q - 0.01) * len(vs)
            assert sum(v < x for v in vs) <= (q + 0.01) * len(vs)


def test_single_channel_filter_reaches_scan(spark):
    df = reports.channel_videos(spark, data_dir("sf0.01"), "UCCbdmYYwbAbVKbhp9gfeQo4")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "EqualTo(channel_id,UCCbdmYYwbAbVKbhp9gfeQo4)" in plan.split("PushedFilters")[1]
    assert "comment_details" not in plan.split("ReadSchema")[1]

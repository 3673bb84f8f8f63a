import os

import pytest

from channelhouse.plans.questions import QUESTIONS, answer
from channelhouse.sources.tables import read_table


@pytest.mark.parametrize("question", sorted(QUESTIONS))
def test_every_question_for_one_all_and_no_channel(spark, data_root, question):
    folder = os.path.join(data_root, "sf0.001")
    channel = read_table(spark, folder, "channel_docs").selectExpr("min(channel_id) as c").first().c
    every = answer(spark, folder, question)
    one = answer(spark, folder, question, channel_id=channel)
    assert one.columns == every.columns
    if "channel_id" in one.columns:
        assert {r.channel_id for r in one.collect()} <= {channel}
    assert answer(spark, folder, question, channel_id="no such channel").count() == 0


def test_month_and_year_are_chosen(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    question = "Videos of a chosen month and year"
    counts = [answer(spark, folder, question, month=m, year=2024).count() for m in range(1, 13)]
    assert sum(counts) > 0 and len(set(counts)) > 1


def test_channel_filter_reaches_the_scan(spark, data_root, capsys):
    answer(spark, os.path.join(data_root, "sf0.001"), "Top 20 long videos by views", channel_id="x").explain()
    assert "EqualTo(channel_id,x)" in capsys.readouterr().out

import pytest


@pytest.fixture
def frame(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names jobs use inside."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows],
                                     "doc_id bigint, text string, kept string, n int, label string")
    return build


# Made up for the tests: nulls, empty and very long texts, ties and repeated rows.
@pytest.fixture
def odd_rows():
    return [(1, None), (2, ""), (3, " \n "), (4, "word"), (4, "word"), (None, "word"), (5, "é ü 漢字 😀"),
            (6, "long text " * 30_000), (7, None)]

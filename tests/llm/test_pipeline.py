import os

import pytest

import corpus_pipeline
from channelhouse.llm.id_filter import without


def test_without_drops_just_the_given_ids(spark, frame, odd_rows):
    ids = spark.createDataFrame([(4,), (4,), (6,), (77,)], "doc_id bigint")
    docs = frame(odd_rows)
    got = without(docs, ids)
    assert got.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 1, 2, 3, 5, 7]
    assert without(docs, ids.limit(0)).count() == len(odd_rows)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_keep_columns_and_drop_copies(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "ids", "n_tokens", "text"]
    assert 0 < encoded.count() <= docs.count()


def test_exact_copies_are_judged_by_id_and_text(spark, frame):
    rows = [(1, "a b"), (1, "a b"), (2, "a  b"), (2, "other"), (None, "a b"), (None, "c"), (None, "c"), (3, None), (4, "")]
    got = corpus_pipeline.drop_exact_copies(spark, frame(rows), "")
    assert sorted(map(str, ((r.doc_id, r.text) for r in got.collect()))) == sorted(
        map(str, [(1, "a b"), (2, "other"), (None, "c"), (3, None)]))


def test_toxic_documents_and_leaks_go(spark, data_root, frame):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels", "benchmark"))
    known = labels.where("toxic is not null").join(docs.select("doc_id"), "doc_id").select("doc_id", "toxic")
    left = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id").collect()}
    gone = {mark: [r.doc_id not in left for r in known.where(f"toxic = {mark}").collect()] for mark in (0, 1)}
    assert sum(gone[1]) >= 0.95 * len(gone[1]) > 0 and sum(gone[0]) <= 0.02 * len(gone[0])
    item = benchmark.first().text
    clean = corpus_pipeline.drop_leaks(spark, frame([(1, f"Before. {item} After."), (2, "no leak"), (3, None)]), folder)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3]

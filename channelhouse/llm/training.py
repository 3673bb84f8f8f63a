"""Fit a small model on a bounded sample of labelled documents, in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.memory import give_back_memory

SAMPLE_ROWS = 10_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts and labels of at most ``most`` documents, drawn by a hash of the id.

    The drawn ids are broadcast: there are ``most`` of them at the outside.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")


def fit(sample: DataFrame, learn: Callable[[list[str | None], list[float]], Any]) -> Any:
    """Run ``learn`` on the sample inside one task and bring back what it returns."""
    def task(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = learn(table.column("text").to_pylist(), table.column("label").to_pylist())
        give_back_memory()
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    rows = sample.groupBy().applyInArrow(task, "model binary").collect()
    return pickle.loads(rows[0].model) if rows else learn([], [])

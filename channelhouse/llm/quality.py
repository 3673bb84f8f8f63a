"""Text quality: logistic regression over hashed word n-grams.

Words are runs of letters and digits, and runs of other signs between them; a
text is its single words, pairs and repetitions, weighted by how often they occur and scaled
to unit length. Scoring is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm import hashing, linear
from channelhouse.llm.training import SAMPLE_ROWS, fit, labelled_sample


# A word that comes again after so many words is a feature of its own, whatever the word.
AGAIN = {1: np.uint64(0x1357 << 48), 2: np.uint64(0x2468 << 48)}


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of each text with their weights."""
    shift = np.uint64(64 - linear.BITS)
    for block in hashing.blocks(texts, lower=False):
        for words in hashing.split(hashing.words(block, hashing.LETTER_AND_SIGN_RUNS)):
            pairs = hashing.mix(words[:-1] * np.uint64(3) + words[1:])
            again = [np.full(int((words[lag:] == words[:-lag]).sum()), AGAIN[lag]) for lag in AGAIN]
            grams, counts = np.unique(np.concatenate([words, pairs, *again]) >> shift, return_counts=True)
            weights = 1 + np.log(counts)
            yield grams.astype(np.int64), weights / max(1.0, float(np.sqrt((weights ** 2).sum())))


def learn(texts: list[str | None], labels: list[float]) -> linear.Model:
    rows = linear.Rows.of(list(features(texts)))
    return linear.train(rows, np.array(labels), np.arange(len(labels)), epochs=6, alpha=0.5,
                        l1=0.05, l2=0.01)


def score_column(model: linear.Model) -> Column:
    """Probability that ``text`` is of good quality; null and empty texts get the model's prior."""
    def score(text: pa.Array) -> pa.Array:
        weights = model.dense()
        out = []
        for at in range(0, len(text), 500):
            out += [model.intercept + float(weights[grams] @ values)
                    for grams, values in features(text.slice(at, 500).to_pylist())]
        return pa.array(linear.probability(np.array(out, dtype=np.float64)), pa.float64())

    score.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")("text")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by checksum of the id; their labels are for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.7,
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every whole text, after learning from labels outside the held-out quarter.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1: good). The
    model is fitted on at most ``sample_rows`` labelled documents; labels aren't
    used for anything else. Returns doc_id, held_out, score (0 to 1) and
    predicted (1 from ``least`` up). Without any labels every score is 0.5.
    Repeated rows are scored each.
    """
    usable = labels.where(~held_out(F.col("doc_id")))
    model = fit(labelled_sample(docs, usable, "quality", sample_rows), learn)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       score_column(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))

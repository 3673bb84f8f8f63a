"""Toxicity by a chain of classifiers.

Categories are predicted in order, from narrow kinds of abuse to toxicity as a
whole. Each model sees which words and word beginnings a text has, and the
probabilities of the categories before it. In training these are out-of-fold
predictions, so a later model learns how far the earlier ones can be trusted.

Where labels only say whether a text is toxic, the narrow categories are marked
by seed words within the texts labelled toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm import hashing, linear
from channelhouse.llm.memory import give_back_memory
from channelhouse.llm.training import SAMPLE_ROWS, fit, labelled_sample

# Seed words of the narrow categories, in chain order; the last category is "toxic".
SEEDS = {
    "insult": ("idiot", "moron", "stupid", "clown", "loser"),
    "contempt": ("scum", "trash", "worthless", "pathetic", "disgusting"),
}
CATEGORIES = (*SEEDS, "toxic")
BEGINNINGS = (4, 5, 6)  # bytes of a word's beginning that count as features
FOLDS = 3
CLEARLY = 4.0
LEAST_TEXTS = 3  # features in fewer training texts are left out
REJECTED_FROM = 0.3


class Chain(NamedTuple):
    models: tuple[linear.Model, ...]
    links: tuple[np.ndarray, ...]  # weights of the earlier categories' probabilities


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Hashed words and word beginnings of each text, repeats kept."""
    shift = np.uint64(64 - linear.BITS)
    for block in hashing.blocks(texts):
        found = hashing.words(block, hashing.LETTER_RUNS)
        kinds = [found.hash, *(hashing.mix(found.part_hash(n) + np.uint64(n)) for n in BEGINNINGS)]
        table = (np.stack(kinds, axis=1) >> shift).astype(np.int64)
        for a, b in zip(found.first[:-1], found.first[1:]):
            yield table[a:b].ravel()


def _present(features_of: list[np.ndarray]) -> linear.Rows:
    """Rows that say which features each text has; all values are one 1 in memory."""
    first = np.cumsum([0, *map(len, features_of)])
    index = np.concatenate(features_of) if features_of else np.zeros(0, np.int32)
    return linear.Rows(first, index, np.broadcast_to(1.0, len(index)))


def _text_counts(features_of: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """How many of the chosen texts have each feature."""
    counts = np.zeros(1 << linear.BITS, dtype=np.int64)
    for i in chosen:
        counts[features_of[i]] += 1
    return counts


def _telling(features_of: list[np.ndarray], labels: np.ndarray, chosen: np.ndarray) -> linear.Rows:
    """Rows with only the features that occur clearly more, or less, in labelled texts.

    The test compares the two shares of texts that have a feature; it counts from
    ``CLEARLY`` standard errors on, which chance alone hardly ever reaches.
    """
    marked = _text_counts(features_of, chosen[labels[chosen] > 0])
    plain = _text_counts(features_of, chosen[labels[chosen] <= 0])
    n_marked, n_plain = max(1, int((labels[chosen] > 0).sum())), max(1, int((labels[chosen] <= 0).sum()))
    share = (marked + plain) / (n_marked + n_plain)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_marked + 1 / n_plain))
    kept = np.abs(marked / n_marked - plain / n_plain) >= CLEARLY * error
    return _present([own[kept[own]] for own in features_of])


def _with_links(rows: linear.Rows, earlier: list[np.ndarray]) -> linear.Rows:
    """Rows with one more feature for each earlier category, in the last places of the table."""
    if not earlier:
        return rows
    ends = rows.first[1:]
    at = np.repeat(ends, len(earlier))
    places = np.tile((1 << linear.BITS) - 1 - np.arange(len(earlier)), len(ends))
    return linear.Rows(rows.first + np.arange(len(rows.first)) * len(earlier),
                       np.insert(rows.index, at, places),
                       np.insert(rows.value, at, np.stack(earlier, axis=1).ravel()))


def learn(texts: list[str | None], toxic: list[float]) -> Chain:
    """Train the chain; each category's out-of-fold probabilities feed the later ones."""
    distinct = [np.unique(found).astype(np.int32) for found in features(texts)]
    common = _text_counts(distinct, np.arange(len(distinct))) >= LEAST_TEXTS
    common[-len(CATEGORIES):] = False  # these places hold the links
    for i, own in enumerate(distinct):
        distinct[i] = own[common[own]]
    toxic_labels = np.array(toxic, dtype=np.float64)
    marks = [np.array([bool(re.search("|".join(seeds), text or "", re.I)) for text in texts])
             for seeds in SEEDS.values()]
    labels = [toxic_labels * mark for mark in marks if len(texts)] or [toxic_labels] * len(SEEDS)
    fold = np.arange(len(texts)) % FOLDS
    earlier: list[np.ndarray] = []
    models, links = [], []
    everything = np.arange(len(texts))

    def fitted(category: np.ndarray, chosen: np.ndarray) -> linear.Model:
        return linear.train(_with_links(_telling(distinct, category, chosen), earlier), category, chosen,
                            epochs=10, alpha=0.5, l1=0.1)

    for category in [*labels, toxic_labels]:
        model = fitted(category, everything)
        links.append(model.dense()[(1 << linear.BITS) - 1 - np.arange(len(earlier))].copy())
        own = model.index < (1 << linear.BITS) - len(CATEGORIES)
        models.append(linear.Model(model.index[own], model.weight[own], model.intercept))
        if len(models) < len(CATEGORIES):
            unseen = np.zeros(len(texts))
            for k in range(FOLDS if len(texts) else 0):
                part = fitted(category, np.flatnonzero(fold != k))
                held_out = np.flatnonzero(fold == k)
                for at in range(0, len(held_out), 500):
                    some = held_out[at:at + 500]
                    rows = _with_links(_present([distinct[i] for i in some]), [e[some] for e in earlier])
                    unseen[some] = linear.probability(linear.margins(rows, part))
            earlier.append(unseen)
    return Chain(tuple(models), tuple(links))


def toxicity_column(chain: Chain) -> Column:
    """Probability of every category for ``text``, as a struct."""
    def score(text: pa.Array) -> pa.Array:
        weights = np.stack([model.dense() for model in chain.models], axis=1)
        used = weights.any(axis=1)
        out = []
        for at in range(0, len(text), 500):
            for found in features(text.slice(at, 500).to_pylist()):
                sums = weights[np.unique(found[used[found]])].sum(axis=0, dtype=np.float64)
                known: list[float] = []
                for total, model, link in zip(sums, chain.models, chain.links):
                    known.append(float(linear.probability(
                        total + model.intercept + float(np.dot(link, known) if known else 0.0))))
                out.append(known)
        give_back_memory()
        table = np.array(out, dtype=np.float64).reshape(-1, len(CATEGORIES))
        return pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(len(CATEGORIES))],
                                          names=list(CATEGORIES))

    score.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, f"struct<{','.join(f'{c}:double' for c in CATEGORIES)}>")("text")


def fitted_chain(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Chain:
    """A chain fitted on at most ``sample_rows`` documents with a toxic label (0 or 1)."""
    return fit(labelled_sample(docs, labels, "toxic", sample_rows), learn)


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Toxicity of every whole text.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. Returns doc_id,
    the probabilities insult, contempt and toxicity, and toxic (from 0.3 up).
    Null and empty texts get the share of toxic texts in training. Without any
    labels every probability is about 0.5. Repeated rows are scored each.
    """
    column = toxicity_column(fitted_chain(docs, labels, sample_rows))
    return docs.select("doc_id", column.alias("p")).select(
        "doc_id", "p.insult", "p.contempt", F.col("p.toxic").alias("toxicity"),
        (F.col("p.toxic") >= REJECTED_FROM).alias("toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that aren't toxic, with all their columns."""
    column = toxicity_column(fitted_chain(docs, labels, sample_rows))
    return docs.where(column["toxic"] < REJECTED_FROM)

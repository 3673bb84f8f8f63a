"""Sparse logistic regression over hashed features, trained by FTRL-proximal updates."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITS = 20  # features are hashed to 2^BITS weights
BATCH = 32  # rows whose gradients are summed before an update


class Rows(NamedTuple):
    """Feature rows laid end to end: row i is first[i]:first[i+1]."""

    first: np.ndarray
    index: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> Rows:
        sizes = np.array([len(index) for index, _ in rows], dtype=np.int64)
        return cls(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
                   np.concatenate([i for i, _ in rows]) if rows else np.zeros(0, np.int64),
                   np.concatenate([v for _, v in rows]) if rows else np.zeros(0))


class Model(NamedTuple):
    """The weights that aren't zero, and the intercept."""

    index: np.ndarray
    weight: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << BITS, dtype=np.float32)
        weights[self.index] = self.weight
        return weights


def probability(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def margins(rows: Rows, model: Model) -> np.ndarray:
    """Sparse dot product of every row with the weights, plus the intercept."""
    terms = np.concatenate([[0.0], np.cumsum(model.dense()[rows.index] * rows.value)])
    return terms[rows.first[1:]] - terms[rows.first[:-1]] + model.intercept


def train(rows: Rows, labels: np.ndarray, chosen: np.ndarray, epochs: int = 4, alpha: float = 0.1,
          beta: float = 1.0, l1: float = 0.5, l2: float = 0.1) -> Model:
    """Fit the chosen rows. Each weight has its own step size, and small ones stay at zero."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    share = float(np.clip(labels[chosen].mean() if len(chosen) else 0.5, 0.001, 0.999))
    intercept, seen = float(np.log(share / (1 - share))), 1.0
    order = np.random.Generator(np.random.PCG64(1))

    def weights(at: np.ndarray) -> np.ndarray:
        held = z[at]
        return np.where(np.abs(held) <= l1, 0.0,
                        (np.sign(held) * l1 - held) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        mixed = order.permutation(chosen)
        for at in range(0, len(mixed), BATCH):
            batch = mixed[at:at + BATCH]
            spans = [slice(rows.first[i], rows.first[i + 1]) for i in batch]
            owner = np.repeat(np.arange(len(batch)), [s.stop - s.start for s in spans])
            values = np.concatenate([rows.value[s] for s in spans])
            touched, place = np.unique(np.concatenate([rows.index[s] for s in spans]), return_inverse=True)
            w = weights(touched)
            error = probability(np.bincount(owner, w[place] * values, len(batch)) + intercept) - labels[batch]
            gradient = np.bincount(place, error[owner] * values, len(touched))
            step = (np.sqrt(n[touched] + gradient ** 2) - np.sqrt(n[touched])) / alpha
            z[touched] += gradient - step * w
            n[touched] += gradient ** 2
            seen += float((error ** 2).sum())
            intercept -= alpha * float(error.sum()) / np.sqrt(seen)
    index = np.flatnonzero(np.abs(z) > l1)
    return Model(index, weights(index).astype(np.float32), intercept)

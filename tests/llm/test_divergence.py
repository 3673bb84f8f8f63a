import random
import re
from collections import Counter

import numpy as np
import pytest

from channelhouse.llm import divergence

FIELDS = "text string, lang string, source string, n string, item string"


def _ranked(found, last=None):
    for at, (value, item) in enumerate(sorted((-value, item.encode()) for item, value in found), 1):
        if last is None or at <= last:
            yield item.decode(), -value, at


def _brute(rows):
    """All differences, term by term."""
    texts = [(t or "", lang or "", source or "") for t, lang, source, *_ in rows]
    out = set()
    for lang in {r[1] for r in texts}:
        counts, docs = {s: Counter() for _, own, s in texts if own == lang}, Counter()
        for text, _, source in (r for r in texts if r[1] == lang):
            text = re.sub("[A-Z]", lambda c: c[0].lower(), text)
            words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
            counts[source].update(words)
            docs.update(set(words))
        kept = [term for term, n in docs.items() if n >= 30]

        def probabilities(n):
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept}

        p, q = {s: probabilities(n) for s, n in counts.items()}, probabilities(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in counts if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if counts[s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", *r) for r in _ranked(pairs)}
            out |= {(lang, s, "term", *r) for r in _ranked(terms, 50)}
    return out


@pytest.fixture
def rows():
    rnd = random.Random(5)
    words = [f"{a}{b}" for a in "aBÉж漢" for b in "cdefghijklmnopqrst"]
    made = [(" ".join(rnd.choices(words[k:], k=rnd.randrange(1, 40))), rnd.choice(("en", "de")), f"s{k}", "x", "y")
            for k in range(12) for _ in range(60)]
    rare = [("only here", "fr", s, "x", "y") for s in ("a", "b", None)]
    odd = [(None, None, "s", "x", "y"), ("", "en", "none", "x", "y"), ("cc " * 50_000, "en", "", "x", "y")]
    return made + rare + odd * 2


def test_differences_equal_a_count_term_by_term(spark, rows, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    got = divergence.source_divergence(spark.createDataFrame(rows, FIELDS)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _brute(rows)


def test_tiles_of_sources(monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", 5)
    levels = np.random.default_rng(1).integers(0, 6, (40, 9))
    totals = levels.sum(axis=0).tolist()
    p = np.array([[1 + 10**9 * (int(n) + 5) // (t + 5 * 40) for n, t in zip(row, totals)] for row in levels])
    whole = {}
    for left, right, tile in divergence.differences(levels, totals, 40):
        whole |= {(left + i, right + j): tile[i, j] for i, j in np.ndindex(tile.shape)}
    assert all(whole[i, j] == np.abs(p[:, i] - p[:, j]).sum() for i in range(9) for j in range(i, 9))


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], FIELDS)).count() == 0

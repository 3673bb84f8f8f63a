import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from channelhouse.llm.components import connected_components
from channelhouse.llm.exact_dedup import exact_duplicates
from channelhouse.llm.near_dedup import near_duplicates
from channelhouse.session import new_work_dir


def _texts(seed=3):
    """Groups of edited copies, exact copies, and texts of their own (made up for the test)."""
    rnd = random.Random(seed)
    texts = []
    for group in range(25):
        words = [f"w{rnd.randrange(5000)}" for _ in range(rnd.choice((3, 20, 80, 200)))]
        for _ in range(rnd.choice((1, 2, 12))):
            copy = list(words)
            for _ in range(rnd.choice((0, 0, 1, 3, 8))):
                copy[rnd.randrange(len(copy))] = f"e{rnd.randrange(10**6)}"
            texts.append((rnd.choice((" ", "\n", "\t "))).join(copy))
    rnd.shuffle(texts)
    return list(enumerate(texts))


def _brute(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_equal_brute_force(frame):
    rows = _texts()
    got = near_duplicates(frame(rows), size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_odd_rows(frame, odd_rows):
    got = near_duplicates(frame(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert all(r.n_shingles == 0 and r.kept for r in got if r.doc_id in (1, 2, 3, 7))
    assert [r.component_id for r in got if r.doc_id == 4] == [4, 4]
    assert near_duplicates(frame([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionAll(
        spark.createDataFrame([(100, 101), (101, 100), (7, 7), (None, 3)], "a bigint, b bigint"))
    got = {r.node: r.component for r in connected_components(edges, new_work_dir(spark, "test")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def _expected_copies(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_exact_duplicates(frame):
    rows = [*_texts(), (900, None), (901, ""), (902, " "), (903, "\n\n"), (904, "Word"), (905, "word")]
    want = _expected_copies(rows)
    got = exact_duplicates(frame(rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want


def test_equal_digests_of_different_texts_are_told_apart(frame):
    rows = _texts()
    weak = exact_duplicates(frame(rows), digest=lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in weak.collect()} == _expected_copies(rows)


def test_exact_duplicates_of_odd_rows(frame, odd_rows):
    got = exact_duplicates(frame(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert [(r.keep_id, r.group_size, r.kept) for r in got if r.doc_id is None] == [(4, 3, False)]
    assert exact_duplicates(frame([])).count() == 0

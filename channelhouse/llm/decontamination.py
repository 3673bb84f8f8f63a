"""Find benchmark passages in documents by fingerprints of item-sized windows.

Benchmark items of about one length share a window size, somewhat under the
shortest one's, so that an edit leaves some window of the item alone. An item is
fingerprinted (64-bit SimHash over word pairs) over its first, middle and last
such window, and a document over every window. The bits are split into four
parts; two fingerprints that differ in at most 11 bits differ in at most two bits
of some part, so tables of all such values of each part find every pair within
that radius. A window with one word in fifty replaced is about 5 bits away,
unrelated text about 32.

Around each find, a window of the item's own size slides over the document word
by word. Its runs of five words, weighted by how few items hold them, must agree
with the item's to 0.8 or more; the best place counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm import hashing
from channelhouse.llm.memory import give_back_memory
from channelhouse.session import new_work_dir

RUN = 5
PARTS = 4             # of 16 bits
PART_ERRORS = 2
RADIUS = PARTS * (PART_ERRORS + 1) - 1
CLASS_RATIO = 1.5     # longest to shortest item that share a window size
WINDOW_SHARE = 0.6    # of the shortest item
GROUPS = 16           # of fingerprints that share a bit of the tables
ITEMS_AT_ONCE = 5_000
CHUNK = 16_384        # windows fingerprinted at once


class Items(NamedTuple):
    """One batch of benchmark items: ids, word hashes and the weight of each run."""

    ids: tuple[int | None, ...]
    words: tuple[bytes, ...]
    weights: dict[int, float]
    most: float  # weight of a run that a single item holds


def _word_hashes(texts: list[str]) -> Iterator[np.ndarray]:
    for block in hashing.blocks([text.lower() for text in texts]):
        yield from hashing.split(hashing.words(block, hashing.LETTER_RUNS))


def _run_hashes(words: np.ndarray) -> np.ndarray:
    return hashing.joined([words[k:max(0, len(words) - RUN + 1) + k] for k in range(RUN)])


def _runs(words: np.ndarray) -> dict[int, int]:
    """How often each run of five words occurs."""
    values, counts = np.unique(_run_hashes(words), return_counts=True)
    return dict(zip(values.tolist(), counts.tolist()))


def similarity(found: dict[int, int], item: dict[int, int], weights: dict[int, float], most: float) -> float:
    """Weighted Jaccard similarity of two bags of runs; runs that the item lacks weigh most."""
    both = every = 0.0
    for run in found.keys() | item.keys():
        weight, x, y = weights[run] if run in item else most, found.get(run, 0), item.get(run, 0)
        both, every = both + weight * min(x, y), every + weight * max(x, y)
    return both / every if every else 0.0


def _distinct_runs(text: pa.Array) -> pa.Array:
    found = (_runs(words) if len(words) >= RUN else {} for words in _word_hashes(text.to_pylist()))
    return pa.array([np.array(list(runs), dtype=np.uint64).view(np.int64) for runs in found], pa.list_(pa.int64()))


def prepare(benchmark: DataFrame) -> list[Items]:
    """Benchmark items in batches of bounded size; texts of under five words are left out.

    Runs are weighted by all items together, so the batches don't change a similarity.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "text is not null").distinct()
    total = items.count()
    batches = -(-total // ITEMS_AT_ONCE)
    if not batches:
        return []
    batch = F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)).alias("batch")
    path = new_work_dir(benchmark.sparkSession, "benchmark-runs")
    (items.select(batch, F.explode(F.arrow_udf(_distinct_runs, "array<bigint>")("text")).alias("run"))
     .groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.collect_set("batch").alias("batches"))
     .write.parquet(path))
    held = benchmark.sparkSession.read.parquet(path)
    prepared = []
    for k in range(batches):
        rows = items.where(batch == k).collect()
        counts = held.where(F.array_contains("batches", F.lit(k).cast("long"))).select("run", "n").toArrow()
        runs = counts["run"].to_numpy().view(np.uint64).tolist()
        weights = 1 + np.log(total / counts["n"].to_numpy())
        prepared.append(Items(tuple(r.item_id for r in rows),
                              tuple(w.tobytes() for w in _word_hashes([r.text for r in rows])),
                              dict(zip(runs, weights.tolist())), 1 + float(np.log(total))))
    return prepared


def simhashes(features: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """For each window size the 64-bit SimHash of every window of successive features."""
    narrow = np.uint8 if max(sizes) < 256 else np.int32
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64).astype(narrow, copy=False)
    sums = [bits]  # over 1, 2, 4, ... features
    while 2 ** len(sums) <= max(sizes):
        half = 2 ** (len(sums) - 1)
        sums.append(sums[-1][:-half] + sums[-1][half:])
    for size in sizes:
        count, at = max(0, len(features) - size + 1), 0
        total = np.zeros((count, 64), dtype=narrow)
        for power, part in enumerate(sums):
            if size >> power & 1:
                total += part[at:at + count]
                at += 2 ** power
        yield np.packbits((total > size // 2).ravel()).view(np.uint64)


def _pairs(words: np.ndarray) -> np.ndarray:
    return hashing.mix(words[:-1] * np.uint64(3) + words[1:])


def _parts(prints: np.ndarray) -> np.ndarray:
    return prints.view(np.uint16).reshape(-1, PARTS)


class _Class(NamedTuple):
    size: int                 # words in a window
    prints: np.ndarray        # fingerprints of the items' windows
    items: np.ndarray         # whose they are
    offsets: np.ndarray       # where in the item the window starts
    near: np.ndarray          # for each part and value, a bit for each group: whether one of it is near enough


@lru_cache(maxsize=1)
def _classes(words: tuple[bytes, ...]) -> list[_Class]:
    """Window sizes with their lookup tables; made once for each worker."""
    lengths = np.array([len(w) // 8 for w in words])
    errors = np.array([sum(1 << b for b in bits) for n in range(PART_ERRORS + 1)
                       for bits in combinations(range(16), n)], dtype=np.uint16)
    order = [i for i in np.argsort(lengths, kind="stable") if lengths[i] >= RUN]
    classes = []
    while order:
        shortest = int(lengths[order[0]])
        size = max(RUN, int(shortest * WINDOW_SHARE))
        members = [i for i in order if lengths[i] <= shortest * CLASS_RATIO]
        order = order[len(members):]
        windows = [(i, start) for i in members
                   for start in sorted({0, (int(lengths[i]) - size) // 2, int(lengths[i]) - size})]
        pairs = [_pairs(np.frombuffer(words[i], dtype=np.uint64)[start:start + size]) for i, start in windows]
        prints = np.concatenate([next(simhashes(own, [size - 1])) for own in pairs])
        near = np.zeros((PARTS, 1 << 16), dtype=np.uint16)
        for k, values in enumerate(_parts(prints)):
            for part, value in enumerate(values):
                near[part, value ^ errors] |= np.uint16(1 << k % GROUPS)
        items, offsets = np.array(windows).T
        classes.append(_Class(size, prints, items, offsets, near))
    return classes


def _near_windows(words: np.ndarray, classes: list[_Class]) -> Iterator[tuple[int, int, int, int]]:
    """Windows within the radius of an item's: place, size, item, and where in the item it starts."""
    pairs = _pairs(words)
    widest = max((known.size for known in classes), default=0)
    for at in range(0, len(pairs) if classes else 0, CHUNK):
        part = pairs[at:at + CHUNK + widest]
        fitting = [known for known in classes if known.size <= len(part) + 1]
        for known, prints in zip(fitting, simhashes(part, [k.size - 1 for k in fitting]) if fitting else ()):
            prints = prints[:CHUNK]
            groups = np.bitwise_or.reduce([table[own] for table, own in zip(known.near, _parts(prints).T)])
            for group in range(min(GROUPS, len(known.prints))):
                places = np.flatnonzero(groups & np.uint16(1 << group))
                apart = np.bitwise_count(prints[places, None] ^ known.prints[None, group::GROUPS])
                for place, k in zip(*np.nonzero(apart <= RADIUS)):
                    window = group + k * GROUPS
                    yield int(at + places[place]), known.size, int(known.items[window]), int(known.offsets[window])


def _best_start(runs: list[int], size: int, at_end: bool, bag: dict[int, int], weights: dict[int, float],
                most: float) -> int:
    """Where the window of ``size`` runs starts that is most like ``bag``.

    At the end of a document, windows may reach beyond it.
    """
    own = sum(weights[run] * n for run, n in bag.items())
    held: Counter[int] = Counter()
    both = window = 0.0
    best = (-1.0, 0)
    for k in range(len(runs) + (size - 1 if at_end else 0)):
        if k < len(runs):
            run, weight = runs[k], weights[runs[k]] if runs[k] in bag else most
            held[run] += 1
            window += weight
            both += weight if held[run] <= bag.get(run, 0) else 0.0
        if k >= size:
            run = runs[k - size]
            weight = weights[run] if run in bag else most
            both -= weight if held[run] <= bag.get(run, 0) else 0.0
            held[run] -= 1
            window -= weight
        if k >= size - 1:
            best = max(best, (round(both / (own + window - both), 9), size - 1 - k))
    return -best[1]


def _places(starts: list[int], size: int, first: int, end: int) -> list[list[int]]:
    """Stretches of runs from ``first`` to ``end`` with all windows of ``size`` runs that start near one of ``starts``.

    Words put in or left out move a window by up to a quarter of its size.
    """
    places: list[list[int]] = []
    slack = size // 4 + RUN
    for start in sorted(starts):
        a, b = max(first, start - slack), min(end, start + size + slack)
        if places and a <= places[-1][1]:
            places[-1][1] = max(b, places[-1][1])
        else:
            places.append([a, b])
    return places


def leaks_in(items: Items, at_least: float = 0.8) -> Column:
    """Column of the items found in ``text``: id, similarity and first word of the best place."""
    ids, known_words, weights, most = items

    def found_in(block: list[bytes]) -> list[list[dict]]:
        found = hashing.words(block, hashing.LETTER_RUNS)
        runs = _run_hashes(found.hash)
        starts: dict[tuple[int, int], list[int]] = defaultdict(list)
        for place, size, item, offset in _near_windows(found.hash, _classes(known_words)):
            doc = int(np.searchsorted(found.first, place, "right")) - 1
            if place + size <= found.first[doc + 1]:  # else the window goes on into the next document
                starts[doc, item].append(place - offset)
        out: list[list[dict]] = [[] for _ in block]
        for (doc, item), own in sorted(starts.items()):
            first, end = int(found.first[doc]), int(found.first[doc + 1])
            known = np.frombuffer(known_words[item], dtype=np.uint64)
            bag, size = _runs(known), len(known) - RUN + 1
            best = (0.0, 0)
            for a, b in _places(own, size, first, end - RUN + 1):
                start = a + _best_start(runs[a:b].tolist(), size, b == end - RUN + 1, bag, weights, most)
                there = _runs(found.hash[start:min(end, start + len(known))])
                best = max(best, (similarity(there, bag, weights, most), first - start))
            if best[0] >= at_least:
                out[doc].append({"item_id": ids[item], "similarity": best[0], "first_word": -best[1]})
        return out

    def find(text: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(text), 500):
            texts = [(t or "").lower() for t in text.slice(at, 500).to_pylist()]
            for block in hashing.blocks(texts):
                out += found_in(block)
        give_back_memory()
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                                                 ("first_word", pa.int64())])))

    find.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, "array<struct<item_id:bigint,similarity:double,first_word:bigint>>")("text")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds, from its whole text.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Words are runs
    of digits, letters and non-ASCII characters, lower-cased. Returns one
    row for each document and item found: doc_id, item_id, similarity (0.8 to 1)
    and first_word (of the best place; the first of equals). Null and empty
    texts hold nothing; items of under five words are not looked for; repeated
    documents are each reported.
    """
    found = [docs.select("doc_id", F.inline(leaks_in(items))) for items in prepare(benchmark)]
    if not found:
        return docs.select("doc_id", F.lit(None).cast("long").alias("item_id"),
                           F.lit(None).cast("double").alias("similarity"),
                           F.lit(None).cast("long").alias("first_word")).where(F.lit(False))
    return reduce(DataFrame.unionAll, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in prepare(benchmark):
        docs = docs.where(F.size(leaks_in(items)) == 0)
    return docs

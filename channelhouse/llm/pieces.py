"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The model is compiled to arcs: the normaliser marks spaces, every piece is an arc
over its characters, and a character without a piece has an arc over its bytes.
An arc's weight may depend on the arc before it. For a model of merges, a piece
may follow another at no cost if merging their joint text gives just these two,
and never otherwise; the one path of finite weight is then what the merges give.
For a unigram model an arc costs the negative log-probability of its piece. The
text is composed with the arcs from left to right, in the tropical semiring.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from channelhouse.llm.memory import give_back_memory

SPACE = "▁"  # stands for a space inside pieces
NEVER = float("inf")
# Words whose encoding, and pairs of pieces whose order, a worker remembers at once.
KNOWN_WORDS, KNOWN_PAIRS = 150_000, 300_000
TEXTS_AT_ONCE = 200  # results are handed on in batches of this size


class Rules(NamedTuple):
    """What a model file says, in a form that travels to the workers."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merges: bool
    space_first: bool
    squeeze: bool


def read_rules(model_path: str) -> Rules:
    """Read a model file; one with its own character map is refused."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    normaliser = model.normalizer_spec
    if normaliser.precompiled_charsmap or not normaliser.escape_whitespaces:
        raise ValueError("only models that leave characters as they are can be compiled")
    if model.trainer_spec.model_type not in (1, 2) or not model.trainer_spec.byte_fallback:
        raise ValueError("only unigram and merge models with byte fallback can be compiled")
    return Rules(tuple(p.piece for p in model.pieces), tuple(p.score for p in model.pieces),
                 tuple(p.type for p in model.pieces), model.trainer_spec.model_type == 2,
                 normaliser.add_dummy_prefix, normaliser.remove_extra_whitespaces)


class Transducer:
    def __init__(self, rules: Rules):
        self.rules = rules
        normal = {1, 4}
        self.ids = {p: i for i, (p, k) in enumerate(zip(rules.pieces, rules.kinds)) if k in normal}
        # Every beginning of a piece; with its id if it is one itself, else -1.
        self.arcs = {p[:n]: -1 for p in self.ids for n in range(1, len(p))} | self.ids
        self.byte_ids = [rules.pieces.index(f"<0x{b:02X}>") for b in range(256)]
        self.raw = np.array([p.replace(SPACE, " ").encode() for p in rules.pieces], dtype=object)
        self.raw[self.byte_ids] = [bytes([b]) for b in range(256)]
        self.fallback = 10 - min(rules.scores)
        # If no piece holds a space mark after another character, words are independent.
        apart = all(SPACE not in p.lstrip(SPACE) for p in self.ids)
        self.units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s:.+)")
        self.fitting: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits_known = 0
        self.known: dict[str, bytes] = {}

    def merged(self, text: str, until: int = 1) -> list[str]:
        """Merge neighbours into the best-scored piece, leftmost first, down to ``until`` parts."""
        parts = list(text)
        while len(parts) > until:
            best, where = -NEVER, -1
            for k in range(len(parts) - 1):
                piece = self.ids.get(parts[k] + parts[k + 1])
                if piece is not None and self.rules.scores[piece] > best:
                    best, where = self.rules.scores[piece], k
            if where < 0:
                break
            parts[where:where + 2] = [parts[where] + parts[where + 1]]
        return parts

    def edge(self, piece: str, right: bool) -> list[tuple[str, float]]:
        """The parts that stand at one edge of a piece while it is merged, whole piece first.

        Each comes with the score of the merge that swallows it.
        """
        found = self.edges[right].get(piece)
        if found is None:
            found, part, swallowed = [], piece, -NEVER
            while True:
                found.append((part, swallowed))
                if len(part) == 1:
                    break
                halves = self.merged(part, until=2)
                swallowed = self.rules.scores[self.ids[part]]
                part = halves[-1 if right else 0]
            self.edges[right][piece] = found
        return found

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging the joint text of two pieces gives these two again."""
        if before[-1] == piece[0] == SPACE:  # marks merge at one score, so order decides
            return self.merged(before + piece) == [before, piece]
        for left, left_goes in self.edge(before, True):
            for right, right_goes in self.edge(piece, False):
                joint = self.ids.get(left + right)
                # A merge across the border wins unless one of its parts is swallowed first.
                if joint is not None:
                    score = self.rules.scores[joint]
                    if score > left_goes and score >= right_goes:
                        return False
        return True

    def fits(self, before: int, piece: int) -> bool:
        """Whether an arc may come after another one; -1: no piece, or none that could merge."""
        self.fits_known += 1
        if self.fits_known > KNOWN_PAIRS:
            self.fits_known = 0
            for known in self.fitting.values():
                known.clear()
        text = self.rules.pieces[piece]
        return self.merged(text) == [text] if before < 0 else self.may_follow(
            self.rules.pieces[before], text)

    def free_path(self, unit: str) -> list[int]:
        """Ids along the one path of finite weight through a model of merges.

        Arcs cost nothing or can't be taken, so the first path that reaches the
        end is the shortest. Longer arcs are tried first. A place is reached
        validly by one arc only, so one that leads nowhere is never tried again.
        """
        arcs, fitting, n = self.arcs, self.fitting, len(unit)
        trail: list[tuple[int, int, list[tuple[int, int]]]] = []
        dead: set[int] = set()
        at, before = 0, -1
        while at < n:
            open_arcs, end = [], at + 1
            while end <= n:
                piece = arcs.get(unit[at:end])
                if piece is None:
                    break
                if piece >= 0:
                    open_arcs.append((piece, end))
                end += 1
            if not open_arcs or open_arcs[0][1] > at + 1:
                open_arcs.insert(0, (-1, at + 1))  # a character without a piece
            while True:
                while not open_arcs:  # back to the last place with arcs left
                    dead.add(at)
                    at, before, open_arcs = trail.pop()
                piece, end = open_arcs.pop()
                if end in dead:
                    continue
                if piece >= 0:
                    known = fitting[before]
                    fits = known.get(piece)
                    if fits is None:
                        fits = known[piece] = self.fits(before, piece)
                    if not fits:
                        continue
                trail.append((at, before, open_arcs))
                at, before = end, piece
                break
        found: list[int] = []
        for (start, _, _), (end, piece, _) in zip(trail, [*trail[1:], (at, before, [])]):
            if piece >= 0:
                found.append(piece)
            else:
                found += self.bytes_of(unit[start:end])
        return found

    def cheapest_path(self, unit: str) -> list[int]:
        """Ids along the shortest path, each arc costing its negative log-probability."""
        cost, last = [0.0] + [NEVER] * len(unit), [(0, -1)] * (len(unit) + 1)
        for at in range(len(unit)):
            ends = [(at + 1, -1, self.fallback)]
            for end in range(at + 1, len(unit) + 1):
                piece = self.arcs.get(unit[at:end])
                if piece is None:
                    break
                if piece >= 0:
                    ends.append((end, piece, -self.rules.scores[piece]))
            for end, piece, weight in ends:
                if cost[at] + weight < cost[end]:
                    cost[end], last[end] = cost[at] + weight, (at, piece)
        found: list[list[int]] = []
        at = len(unit)
        while at:
            start, piece = last[at]
            found.append([piece] if piece >= 0 else self.bytes_of(unit[start:at]))
            at = start
        return [i for part in reversed(found) for i in part]

    def bytes_of(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode("utf-8", "surrogatepass")]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        if self.rules.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return np.zeros(0, dtype=np.int32)
        path = self.free_path if self.rules.merges else self.cheapest_path
        known = self.known
        units = self.units.findall((SPACE if self.rules.space_first else "") + text.replace(" ", SPACE))
        parts = list(map(known.get, units))
        for k, part in enumerate(parts):
            if part is None:
                unit = units[k]
                parts[k] = part = np.array(path(unit), dtype=np.int32).tobytes()
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                if len(unit) < 64:
                    known[unit] = part
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids stand for."""
        text = b"".join(self.raw[ids].tolist()).decode("utf-8", "replace")
        return text[1:] if self.rules.space_first and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _compiled(rules: Rules) -> Transducer:
    return Transducer(rules)


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text to piece ids, and decode the ids again.

    ``docs`` has doc_id and text; ``model_path`` is read on the machine that
    plans the job. Returns doc_id, ids, n_tokens and text (decoded). Null and
    empty texts have no ids and an empty text. Decoding gives the text back,
    but for the character U+2581, which the model can't tell from a space.
    Repeated rows are encoded each.
    """
    spread = docs.sparkSession.sparkContext.broadcast(read_rules(model_path))
    docs = docs.select("doc_id", "text")

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(spread.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = [transducer.encode(t.as_py() or "") for t in part.column(1)]
                sizes = pa.array(map(len, ids), pa.int32())
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))), sizes,
                     pa.array((transducer.decode(i) for i in ids), pa.string())],
                    names=["doc_id", "ids", "n_tokens", "text"])
            give_back_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(both_ways, f"doc_id {kind}, ids array<int>, n_tokens int, text string")

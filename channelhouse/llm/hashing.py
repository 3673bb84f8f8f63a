"""Vectorised word and shingle hashes of UTF-8 texts, for use inside tasks.

Words are found and hashed over the bytes of many texts at once: a polynomial
prefix sum gives the 64-bit hash of any byte range in constant time. A class
table says which bytes separate words; a word is a longest run of bytes of one
class other than 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_011)).integers(
    1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
BLOCK_BYTES = 1 << 20

SPACES = b" \t\n\r\x0b\x0c"


def class_table(*classes: bytes) -> np.ndarray:
    """Byte classes 1, 2, ... in the order given; every other byte separates words."""
    table = np.zeros(256, dtype=np.uint8)
    for number, members in enumerate(classes, 1):
        table[np.frombuffer(members, dtype=np.uint8)] = number
    return table


NOT_SPACE = class_table(bytes(sorted(set(range(256)) - set(SPACES))))
_LETTERS = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
LETTER_RUNS = class_table(_LETTERS)
LETTER_AND_SIGN_RUNS = class_table(
    _LETTERS, bytes(sorted(set(range(33, 127)) - set(_LETTERS))))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> np.uint64(33))) * _MIX_1
    h = (h ^ (h >> np.uint64(33))) * _MIX_2
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, grown when needed."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES * 5 // 4)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


class Words(NamedTuple):
    """Words of one block of texts, in text order."""

    hash: np.ndarray    # uint64
    first: np.ndarray   # first[i]:first[i+1] are the words of text i
    start: np.ndarray   # byte where the word starts, counted over the block
    end: np.ndarray
    prefix: np.ndarray  # polynomial prefix sums, for hashes of parts of words

    def part_hash(self, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes (the whole word if shorter)."""
        stop = np.minimum(self.end, self.start + length)
        return range_hash(self.prefix, self.start, stop)


def range_hash(prefix: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    _, down = _Powers.upto(len(prefix))
    return mix((prefix[stop] - prefix[start]) * down[start])


def blocks(texts: list[str | None], lower: bool = True,
           block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """UTF-8 texts (null: empty) in runs of about ``block_bytes``; A-Z lower-cased."""
    run: list[bytes] = []
    held = 0
    for text in texts:
        raw = b"" if text is None else text.encode("utf-8", "surrogatepass")
        run.append(raw.lower() if lower else raw)
        held += len(raw)
        if held >= block_bytes:
            yield run
            run, held = [], 0
    if run:
        yield run


def words(block: list[bytes], table: np.ndarray) -> Words:
    """Every word of every text of the block with its hash."""
    data = np.frombuffer(b"\n".join([*block, b""]), dtype=np.uint8)
    ends_of_text = np.cumsum([len(raw) + 1 for raw in block])
    up, _ = _Powers.upto(len(data) + 1)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64, out=prefix[1:])
    kind = np.zeros(len(data) + 2, dtype=np.uint8)
    kind[1:-1] = table[data]
    edge = kind[1:] != kind[:-1]
    start = np.flatnonzero(edge & (kind[1:] != 0))
    end = np.flatnonzero(edge & (kind[:-1] != 0))
    first = np.zeros(len(block) + 1, dtype=np.int64)
    first[1:] = np.searchsorted(start, ends_of_text)
    return Words(range_hash(prefix, start, end), first, start, end, prefix)


def joined(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each run of words, given the hashes of its first, second, ... words."""
    out = np.full(len(parts[0]), len(parts), dtype=np.uint64)
    for part in parts:
        out *= np.uint64(_BASE)
        out += part
    return mix(out)


def split(found: Words) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for a, b in zip(found.first[:-1], found.first[1:]):
        yield found.hash[a:b]


def shingles(found: Words, size: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its runs of ``size`` words, in order, repeats kept.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    h, n = found.hash, len(found.hash)
    runs = joined([h[k:n - size + 1 + k] for k in range(size)]) if n >= size else h[:0]
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= size:
            yield runs[a:b - size + 1]
        else:
            yield joined([h[k:k + 1] for k in range(a, b)]) if b > a else h[:0]

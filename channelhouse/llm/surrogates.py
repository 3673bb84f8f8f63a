"""Replace personal data by keyed surrogates of the same type and shape.

An entity is read as a number: each digit or letter is one of those that may
stand in its place, so that case, script, separators, vowels of names, last
letters (which often tell gender) and the validity of card numbers stay as they
are. A keyed permutation of these numbers, without fixed points, gives the
surrogate. The same entity thus has the same surrogate everywhere, and two
entities never share one. A count over the whole corpus checks this before any
text is changed; should it ever fail, the next key is tried.
"""

from __future__ import annotations

import hmac
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from math import isqrt, prod
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, HEX_LETTERS = "0123456789", "abcdef"
# Letters that may stand for one another, by script and kind.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñßš",
             "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_CLASS_OF = {c: alphabet for alphabet in ALPHABETS for c in alphabet}
_LATIN = "abcdefghijklmnopqrstuvwxyz"
LETTERS = re.compile(r"[^\W\d_]+")


class Permutation:
    """A keyed permutation of 0 .. size-1 that moves every number (size > 1)."""

    def __init__(self, key: bytes, domain: str, size: int):
        self.key, self.domain, self.size = key, domain.encode(), size
        self.a = isqrt(size - 1) + 1
        self.b = -(-size // self.a)

    def _round(self, k: int, half: int) -> int:
        said = b"%b|%d|%d|%d" % (self.domain, self.size, k, half)
        return int.from_bytes(hmac.digest(self.key, said, "sha256"))

    def _walk(self, value: int, back: bool) -> int:
        while True:  # values beyond the size are passed through again
            left, right = divmod(value, self.b)
            for k in range(ROUNDS - 1, -1, -1) if back else range(ROUNDS):
                sign = -1 if back else 1
                if k % 2:
                    right = (right + sign * self._round(k, left)) % self.b
                else:
                    left = (left + sign * self._round(k, right)) % self.a
            value = left * self.b + right
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        """One step on a keyed cycle through all numbers."""
        return self._walk((self._walk(value, True) + 1) % self.size, False) if self.size > 1 else value


def _small(text: str) -> str:
    """Lower case with every letter at its place."""
    small = text.lower()
    return small if len(small) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def reshaped(text: str, key: bytes, domain: str, choices: Callable[[int, str], str]) -> str:
    """Replace the characters of ``text``; ``choices`` gives those that may stand at a place.

    Case is kept and does not matter: the same text in another case has the same
    surrogate in that case.
    """
    small = _small(text)
    places = [(i, kinds) for i, c in enumerate(small) if len(kinds := choices(i, c)) > 1 and c in kinds]
    value = 0
    for i, kinds in places:
        value = value * len(kinds) + kinds.index(small[i])
    shape = "".join(c if i not in {p for p, _ in places} else "?" for i, c in enumerate(small))
    value = Permutation(key, f"{domain}|{shape}", prod(len(kinds) for _, kinds in places))(value)
    out = list(text)
    for i, kinds in reversed(places):
        value, k = divmod(value, len(kinds))
        out[i] = kinds[k].upper().replace("SS", "ẞ") if text[i].isupper() else kinds[k]
    return "".join(out)


def _plain(_: int, c: str) -> str:
    return DIGITS if c in DIGITS else _LATIN if c in _LATIN else c


def _hex(_: int, c: str) -> str:
    return DIGITS if c in DIGITS else HEX_LETTERS if c in HEX_LETTERS else _plain(0, c)


def _luhn(digits: str) -> int:
    """Last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def email(text: str, key: bytes) -> str:
    """Both sides of the @ change on their own, so addresses at one host stay together."""
    name, _, host = text.rpartition("@")
    site, dot, top = host.rpartition(".")
    return f"{reshaped(name, key, 'name', _plain)}@{reshaped(site, key, 'host', _plain)}{dot}{top}"


def phone(text: str, key: bytes) -> str:
    """All digits after the country code; separators don't matter for who is meant."""
    digits = "".join(c for c in text if c in DIGITS)
    fixed = 1 if text.startswith("+") else 0
    new = iter(digits[:fixed] + reshaped(digits[fixed:], key, "phone", lambda i, c: (
        DIGITS[1:] if i == 0 and c != "0" else DIGITS if i else c)))
    return "".join(next(new) if c in DIGITS else c for c in text)


def card(text: str, key: bytes) -> str:
    """The first digit stays; a valid number stays valid and an invalid one invalid."""
    digits = "".join(c for c in text if c in DIGITS)
    body = digits[0] + reshaped(digits[1:-1], key, "card" + digits[0], _plain)
    last = (_luhn(body) + int(digits[-1]) - _luhn(digits[:-1])) % 10
    new = iter(f"{body}{last}")
    return "".join(next(new) if c in DIGITS else c for c in text)


def social(text: str, key: bytes) -> str:
    """A social security number: its nine digits change, the hyphens stay."""
    return reshaped(text, key, "social", _plain)


def address(text: str, key: bytes) -> str:
    """An IPv4 address as one 32-bit number."""
    value = int.from_bytes(bytes(map(int, text.split("."))))
    return ".".join(map(str, Permutation(key, "ipv4", 2**32)(value).to_bytes(4)))


def secret(text: str, key: bytes) -> str:
    fixed = 4 if text.startswith(("AKIA", "ASIA")) else 0
    return text[:fixed] + reshaped(text[fixed:], key, "secret", _hex if re.fullmatch(
        "[0-9a-f]+", text) else _plain)


def person(text: str, key: bytes) -> str:
    """Each name on its own, so that a surname alone still matches the full name."""
    def one(name: str) -> str:
        return reshaped(name, key, "person", lambda i, c: c if i == len(name) - 1 else _CLASS_OF.get(c, c))
    return LETTERS.sub(lambda m: one(m[0]), text)


class Kind(NamedTuple):
    name: str
    hint: re.Pattern[str]     # must be somewhere in the text
    pattern: re.Pattern[str]  # group 1 is the entity
    replace: Callable[[str, bytes], str]


_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NAME = r"[^\W\d_a-z][^\W\d_]+"
# In order: an entity found by an earlier kind isn't looked at by a later one.
KINDS = (
    Kind("email", re.compile("@"), re.compile(
        r"(?<![\w.+%-])([\w.+%-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"), email),
    Kind("secret", re.compile("A[KS]IA"), re.compile(r"\b(A[KS]IA[0-9A-Z]{16})\b"), secret),
    Kind("secret", re.compile("(?i:passw|token|secret|api.?key)"), re.compile(
        r"(?i:\b(?:password|passwd|token|secret|api[_-]?key)\b)\s*[=:]\s*[\"']?([A-Za-z0-9_/+-]{6,})"), secret),
    Kind("secret", re.compile("[0-9a-f]{32}"), re.compile(r"\b([0-9a-f]{32,64})\b"), secret),
    Kind("address", re.compile(r"\d\.\d"), re.compile(
        rf"(?<![\d.])({_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)", re.A), address),
    Kind("social", re.compile(r"\d-\d\d-\d"), re.compile(r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])", re.A), social),
    Kind("card", re.compile(r"\d{4}"), re.compile(r"(?<!\d)(\d{4}([ -]?)\d{4}\2\d{4}\2\d{1,7})(?!\d)", re.A), card),
    Kind("phone", re.compile(r"\d{3}|\+\d"), re.compile(
        r"(?<![\w+])(\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\d)", re.A), phone),
    Kind("person", re.compile(r"\b(?:M[rs]|Mrs|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sra?|Señora?)\b"), re.compile(
        rf"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Mme|Mlle|Sra?|Señora?)\b\.? ({_NAME}(?: {_NAME})?)"), person),
)


class Entity(NamedTuple):
    start: int
    end: int
    kind: Kind


def _mentions(text: str, found: list[Entity]) -> Iterator[Entity]:
    """Names of the persons in ``found`` where they stand without a title, also with a genitive s."""
    persons = [e for e in found if e.kind.name == "person"]
    names = {form for e in persons for name in LETTERS.findall(text[e.start:e.end])
             for form in (name, name.upper(), name.capitalize())}
    ends = [0, *(e.end for e in found)]
    for start, end in zip(ends, [*(e.start for e in found), len(text)]) if names else ():
        for m in LETTERS.finditer(text, start, end):
            if m[0] in names:
                yield Entity(*m.span(), persons[0].kind)
            elif m[0][-1] in "sS" and m[0][:-1] in names:
                yield Entity(m.start(), m.end() - 1, persons[0].kind)


def entities(text: str) -> list[Entity]:
    """Entities of one text in order, without overlaps.

    Persons are found by a title; from then on each of their names counts
    anywhere in the text.
    """
    found: list[Entity] = []
    for kind in KINDS:
        if kind.hint.search(text):
            ends = [0, *(e.end for e in found)]
            starts = [e.start for e in found]
            found += [Entity(*m.span(1), kind) for m in kind.pattern.finditer(text)
                      if ends[bisect_left(starts, m.end(1))] <= m.start(1)]
            found.sort(key=lambda e: e.start)
    return sorted([*found, *_mentions(text, found)], key=lambda e: e.start)


def replaced(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and where they stand in it (in characters)."""
    pieces, spans, at, length = [], [], 0, 0
    for start, end, kind in entities(text):
        new = kind.replace(text[start:end], key)
        pieces += [text[at:start], new]
        length += start - at
        spans.append({"kind": kind.name, "start": length, "length": len(new)})
        length += len(new)
        at = end
    return "".join([*pieces, text[at:]]), spans


def _canonical(kind: str, text: str) -> str:
    """What makes two spellings the same entity; just these must have one surrogate."""
    if kind == "address":
        return ".".join(str(int(octet)) for octet in text.split("."))
    if kind in ("phone", "card"):
        return "+" * text.startswith("+") + re.sub(r"\W", "", text)
    return _small(text) if kind in ("email", "person") else text


def _pairs(key: bytes) -> Callable[[pa.Array], pa.Array]:
    def digest(kind: str, text: str) -> int:
        said = f"{kind}|{_canonical(kind, text)}".encode("utf-8", "surrogatepass")
        return int.from_bytes(hmac.digest(key, said, "sha256")[:8], signed=True)

    def found(text: str) -> Iterator[dict]:
        for start, end, kind in entities(text):
            own = text[start:end]
            yield {"entity": digest(kind.name, own), "surrogate": digest(kind.name, kind.replace(own, key))}

    def pairs(text: pa.Array) -> pa.Array:
        return pa.array((list(found(t.as_py() or "")) for t in text), pa.list_(
            pa.struct([("entity", pa.int64()), ("surrogate", pa.int64())])))
    pairs.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return pairs


def collisions(docs: DataFrame, key: bytes) -> int:
    """How many surrogates would stand for two entities, or entities have two surrogates."""
    pairs = F.arrow_udf(_pairs(key), "array<struct<entity:bigint,surrogate:bigint>>")
    met = docs.select(F.inline(pairs("text"))).distinct()
    shared = met.groupBy("surrogate").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    split = met.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return shared.unionAll(split).count()


def with_surrogates(docs: DataFrame, key: bytes, tries: int = 5) -> DataFrame:
    """Replace every entity in every whole text.

    ``docs`` has doc_id and text; whoever has ``key`` can link surrogates to
    entities, so keep it secret. Returns doc_id, text, n_entities and entities
    (kind, start, length in the new text). Null texts stay null, with no
    entities. Repeated rows get the same surrogates.
    """
    for turn in range(tries):
        turn_key = hmac.digest(key, b"%d" % turn, "sha256")
        if not collisions(docs, turn_key):
            break
    else:
        raise RuntimeError(f"surrogates still collide after {tries} keys")

    def replace(text: pa.Array) -> pa.Array:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
        done = [(None, []) if t is None else replaced(t, turn_key) for t in text.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()),
                                           pa.array([s for _, s in done], spans)], names=["text", "entities"])

    replace.__annotations__ = {"text": pa.Array, "return": pa.Array}
    column = F.arrow_udf(replace, "struct<text:string,entities:array<struct<kind:string,start:int,length:int>>>")
    return docs.select("doc_id", column("text").alias("r")).select(
        "doc_id", "r.text", F.size("r.entities").alias("n_entities"), "r.entities")

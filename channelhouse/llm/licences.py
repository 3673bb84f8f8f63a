"""Find licence notices with ordered signature rules.

A rule is a pattern over the text's words with a priority and a confidence.
Rules are built from licence names and the wordings notices use. A rule only
runs on texts that hold its keyword. Where detections overlap, one that lies
inside the span of a detection of higher priority is dropped. The fixed phrases
of ``PHRASES`` are always reported, wherever they stand.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that always count, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# A version after a short name, as in GPLv3, GPL-3.0 and GPL version 3.
_V = r"(?: version| ?v)? ?"
# Licence label, a keyword that all its patterns here contain, and the names by which
# notices call it, as patterns over lower-case words joined by single spaces.
NAMES = (
    ("mit", "mit", r"(?:the )?mit(?: expat)?", r"expat mit"),
    ("mit", "expat", r"(?:the )?expat"),
    ("apache-2", "apache", r"(?:the )?apache(?: software)? licen[sc]e(?: version)? 2(?: 0)?",
     rf"(?:the )?apache{_V}2(?: 0)?"),
    ("apache-2", "asl", rf"(?:the )?asl{_V}2(?: 0)?"),
    ("apache-1", "apache", r"(?:the )?apache(?: software)? licen[sc]e(?: version)? 1(?: [01])?",
     rf"(?:the )?apache{_V}1(?: [01])?"),
    ("gpl-2", "gnu", rf"(?:the )?gnu general public licen[sc]e(?: gpl)?{_V}2(?: 0)?"),
    ("gpl-2", "gpl", rf"(?:the )?(?:gnu )?gpl{_V}2(?: 0)?"),
    ("gpl-3", "gnu", rf"(?:the )?gnu general public licen[sc]e(?: gpl)?{_V}3(?: 0)?"),
    ("gpl-3", "gpl", rf"(?:the )?(?:gnu )?gpl{_V}3(?: 0)?"),
    ("gpl", "gnu", r"(?:the )?gnu general public licen[sc]e"),
    ("gpl", "gpl", r"(?:the )?(?:gnu )?gpl"),
    ("lgpl-2.1", "lesser", rf"(?:the )?gnu lesser general public licen[sc]e(?: lgpl)?{_V}2(?: 1)?"),
    ("lgpl-2.1", "lgpl", rf"(?:the )?(?:gnu )?lgpl{_V}2(?: 1)?"),
    ("lgpl-3", "lesser", rf"(?:the )?gnu lesser general public licen[sc]e(?: lgpl)?{_V}3(?: 0)?"),
    ("lgpl-3", "lgpl", rf"(?:the )?(?:gnu )?lgpl{_V}3(?: 0)?"),
    ("lgpl", "lesser", r"(?:the )?gnu lesser general public licen[sc]e"),
    ("lgpl", "lgpl", r"(?:the )?(?:gnu )?lgpl"),
    ("agpl-3", "affero", rf"(?:the )?gnu affero general public licen[sc]e(?: agpl)?{_V}3(?: 0)?"),
    ("agpl-3", "agpl", rf"(?:the )?(?:gnu )?agpl{_V}3(?: 0)?"),
    ("agpl", "affero", r"(?:the )?gnu affero general public licen[sc]e"),
    ("agpl", "agpl", r"(?:the )?(?:gnu )?agpl"),
    ("bsd-2", "bsd", r"(?:the )?(?:2|two) clause bsd", r"(?:the )?bsd (?:2|two) clause", r"(?:the )?simplified bsd",
     r"(?:the )?freebsd"),
    ("bsd-3", "bsd", r"(?:the )?(?:3|three) clause bsd", r"(?:the )?bsd (?:3|three) clause",
     r"(?:the )?(?:new|modified|revised) bsd"),
    ("bsd", "bsd", r"(?:the |a )?bsd(?: style)?"),
    ("mpl-2", "mozilla", rf"(?:the )?mozilla public licen[sc]e(?: mpl)?{_V}2(?: 0)?"),
    ("mpl-2", "mpl", rf"(?:the )?mpl{_V}2(?: 0)?"),
    ("mpl-1.1", "mozilla", rf"(?:the )?mozilla public licen[sc]e(?: mpl)?{_V}1(?: 1)?"),
    ("mpl-1.1", "mpl", rf"(?:the )?mpl{_V}1(?: 1)?"),
    ("epl-2", "eclipse", rf"(?:the )?eclipse public licen[sc]e(?: epl)?{_V}2(?: 0)?"),
    ("epl-2", "epl", rf"(?:the )?epl{_V}2(?: 0)?"),
    ("epl-1", "eclipse", rf"(?:the )?eclipse public licen[sc]e(?: epl)?{_V}1(?: 0)?"),
    ("epl-1", "epl", rf"(?:the )?epl{_V}1(?: 0)?"),
    ("cddl-1", "distribution", r"(?:the )?common development and distribution licen[sc]e"),
    ("cddl-1", "cddl", rf"(?:the )?cddl(?:{_V}1(?: [01])?)?"),
    ("isc", "isc", r"(?:the )?isc"),
    ("zlib", "zlib", r"(?:the )?zlib(?: libpng)?"),
    ("boost-1", "boost", rf"(?:the )?boost software licen[sc]e{_V}1(?: 0)?"),
    ("boost-1", "bsl", rf"(?:the )?bsl{_V}1 0"),
    ("artistic-2", "artistic", rf"(?:the )?artistic(?: licen[sc]e)?{_V}2(?: 0)?"),
    ("eupl-1.2", "european", r"(?:the )?european union public licen[sc]e"),
    ("eupl-1.2", "eupl", rf"(?:the )?eupl(?:{_V}1 2)?"),
    ("ofl-1.1", "sil", r"(?:the )?sil open font licen[sc]e"),
    ("ofl-1.1", "ofl", rf"(?:the )?(?:sil )?ofl(?:{_V}1 1)?"),
    ("gfdl", "gnu", r"(?:the )?gnu free documentation licen[sc]e"),
    ("gfdl", "gfdl", r"(?:the )?(?:gnu )?gfdl"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"(?:the )?wtfpl"),
    ("cc0-1", "cc0", r"cc0(?: 1(?: 0)?)?(?: universal)?"),
    ("odbl", "database", r"(?:the )?open database licen[sc]e"),
    ("odbl", "odbl", r"(?:the )?odbl"),
)
# Creative Commons licences are named by their terms: codes and words.
CC_TERMS = {
    "by": ("by", "attribution"),
    "by-sa": ("by sa", "attribution share ?alike"),
    "by-nd": ("by nd", "attribution no ?deriv(?:ative)?s"),
    "by-nc": ("by nc", "attribution non ?commercial"),
    "by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
}
# Wordings around a name: pattern, priority, confidence.
WORDINGS = (
    (r"(?:released|licensed|distributed|available|published|made available|provided) under"
     r"(?: the terms of)?(?: an?)? {name}(?: licen[sc]e)?", 90, 0.95),
    (r"subject to(?: the terms of)? {name}(?: licen[sc]e)?", 80, 0.9),
    (r"licen[sc]e(?:d)?(?: is)? {name}", 70, 0.8),
    (r"spdx licen[sc]e identifier {name}", 100, 1.0),
    (r"{name} licen[sc]e", 60, 0.7),
    (r"under {name}", 50, 0.6),
)
# Sentences by which the text of a licence itself is known: label, keyword, pattern.
BODIES = (
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose"
                      r" with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"
                              r" are permitted"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
)
BODY_PRIORITY, BODY_CONFIDENCE = 95, 0.95
PHRASE_CONFIDENCE = 1.0


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """Every name in every wording, highest priority first; more specific names lead."""
    names = [(label, word, name) for label, word, *known in NAMES for name in known]
    for terms, (code, spelled) in reversed(CC_TERMS.items()):
        names += [(f"cc-{terms}", code.split()[0], rf"(?:cc|creative commons) {code}(?: [1-4](?: \d)?)?"),
                  (f"cc-{terms}", "commons", rf"(?:the )?creative commons {spelled}(?: [1-4](?: \d)?)?")]
    built = [Rule(label, word.encode(),
                  re.compile(rb"(?<= )" + wording.replace("{name}", f"(?:{name})").encode() + rb"(?= )"),
                  priority, confidence)
             for wording, priority, confidence in WORDINGS for label, word, name in names]
    built += [Rule(label, word.encode(), re.compile(rb"(?<= )" + body.encode() + rb"(?= )"),
                   BODY_PRIORITY, BODY_CONFIDENCE) for label, word, body in BODIES]
    return sorted(built, key=lambda rule: -rule.priority)


# A text without any of these has no notice for the rules.
GATE = re.compile(rb"licen[sc]|spdx| under | subject to | hereby granted | redistribution and use | unencumbered ")


def detections(line: bytes) -> list[tuple[int, int, Rule]]:
    """Spans and rules that hold in a text given as words between single spaces."""
    held: list[tuple[int, int, Rule]] = []
    if not GATE.search(line):
        return held
    present: dict[bytes, bool] = {}
    for rule in rules():
        if present.setdefault(rule.keyword, rule.keyword in line):
            for match in rule.pattern.finditer(line):
                a, b = match.span()
                if not any(x <= a and b <= y for x, y, _ in held):
                    held.append((a, b, rule))
    return held


def scan(text: str | None) -> dict:
    """Words, phrase places, labels, confidence and detections of one text."""
    found = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    line = b" " + b" ".join(found) + b" "
    starts: list[int] = []
    base: set[str] = set()
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = line.find(wanted)
        while at >= 0:
            starts.append(line.count(b" ", 0, at))
            base.add(label)
            at = line.find(wanted, at + 1)
    spans = [{"label": rule.label, "first_word": line.count(b" ", 0, a) - 1,
              "words": line.count(b" ", a, b) + 1, "confidence": rule.confidence}
             for a, b, rule in sorted(detections(line), key=lambda d: d[:2])]
    labels = base | {s["label"] for s in spans}
    best = max([s["confidence"] for s in spans] + [PHRASE_CONFIDENCE] * bool(base), default=0.0)
    return {"n_words": len(found), "n_base": len(starts), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)), "score": best, "notices": spans}


SCAN = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
        "labels:string,score:double,notices:array<struct<label:string,first_word:bigint,words:bigint,"
        "confidence:double>>>")
_NOTICE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()),
                     ("confidence", pa.float64())])
_SCAN = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                   ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                   ("score", pa.float64()), ("notices", pa.list_(_NOTICE))])


def licence_scan(text: pa.Array) -> pa.Array:
    return pa.array((scan(t.as_py()) for t in text), _SCAN)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every document, from its whole text.

    ``docs`` has doc_id and text; null and empty texts have no words and empty
    labels. Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased. Returns doc_id, n_words, the number and the first and last
    place of the fixed phrases (words from 0), their labels, all labels (both
    sorted and comma-joined), the highest confidence, and each notice kept.
    Repeated rows are scanned each.
    """
    return docs.select("doc_id", F.arrow_udf(licence_scan, SCAN)("text").alias("s")).select("doc_id", "s.*")

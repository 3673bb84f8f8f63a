"""Main text of web pages, by paths that the pages of a host agree on.

Every page scores its containers: how much text they hold outside menus,
notices and the like, and how little of it is links. A container is named by
its path of tags and classes, with digits left out, so that it means the same
on every page of a site. Each host's pages vote on the path, and every page is
then read again at the host's winning path; of paths with the same text, the
innermost wins. A page without that path keeps its own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.session import new_work_dir

# A quote opens a value only after an equals sign; nothing is tried twice.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b{ATTRIBUTES}>"
    r".*?(?:</(?P=raw)\s*>|$)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attrs>{ATTRIBUTES})>",
    re.S | re.I)
# What follows the last end of a tag may hold the start of one more.
UNFINISHED = re.compile(r"<[a-zA-Z/!?].*", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""",
                       re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html body main article section div td center".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table thead tbody tfoot tr th caption"
    " figure figcaption address details summary hr header footer nav aside form fieldset".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var".split())
# Elements that are never part of the main text.
ASIDE_TAGS = frozenset("nav header footer aside form button select menu dialog head".split())
# Words in a class, id or role that mark an element as not part of the main text,
# unless one of LAYOUT_WORDS goes before, as in has-sidebar.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent"
    " contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice overlay pagination popup promo promoted promotion related replies respond"
    " search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
LAYOUT_WORDS = frozenset("has have no not with without hide".split())
# With one of these, a header belongs to the text, as in entry-header.
OWN_HEADERS = frozenset("article content entry post section story".split())
# Elements nested deeper than this don't count as open, as in browsers.
DEEPEST = 512
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag that ends an open element of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
                "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WORD = re.compile(r"[a-z]+")


class Block:
    """A run of text without a block boundary, and the containers around it.

    While a page is read, each part also says whether it is linked and what sets it aside.
    """

    __slots__ = ("inside", "linked", "parts")

    def __init__(self, inside: tuple[int, ...]):
        self.inside, self.parts, self.linked = inside, [], 0


class Aside(NamedTuple):
    """An element that its tag or attributes set aside from the text."""

    number: int
    by_tag: bool


def _set_aside(names: str) -> bool:
    for name in names.split():
        words = WORD.findall(name)
        if "header" in words and not OWN_HEADERS.isdisjoint(words):
            continue
        for word in words:
            if word in LAYOUT_WORDS:
                break
            if word in ASIDE_WORDS:
                return True
    return False


def _attributes(attrs: str) -> tuple[str, bool, bool]:
    """Generalised class of an element, whether it is hidden, and whether its names set it aside."""
    if not attrs.strip():
        return "", False, False
    found = {m[1].lower(): (m[2] or "").strip("\"'").lower() for m in ATTRIBUTE.finditer(attrs)}
    hidden = ("hidden" in found or found.get("aria-hidden") == "true"
              or "display:none" in found.get("style", "").replace(" ", ""))
    return ".".join(sorted(set(WORD.findall(found.get("class", ""))))), hidden, _set_aside(
        " ".join(found.get(k, "") for k in ("class", "id", "role")))


def _wrappers(blocks: list[Block], mains: list[tuple[Aside, ...]], articles: dict[int, tuple[Aside, ...]],
              headings: list[tuple[str, tuple[Aside, ...]]]) -> set[Aside]:
    """Elements set aside that hold the main text all the same, so that they must stay.

    These are all around a main element. Of those not set aside by their tag, they
    are also all around the longest article, and those with most of the running
    text, if a heading of the page's highest level is in them: a layout's wrapper
    has it, a long list of comments doesn't.
    """
    total, held, long = 0, Counter(), Counter()
    for block in blocks:
        for piece, linked, asides in block.parts:
            if not linked and not any(a.by_tag for a in asides):
                size = len(piece.strip())
                total += size
                held.update(dict.fromkeys(asides, size))
                long.update(dict.fromkeys(articles.keys() & block.inside, size))
    top = min((tag for tag, _ in headings), default=None)
    titled = {a for tag, asides in headings if tag == top for a in asides}
    longest = max(long, key=lambda n: (long[n], -n), default=None)
    return {a for asides in mains for a in asides} | {
        a for a in articles.get(longest, ()) if not a.by_tag} | {
        a for a, size in held.items() if 2 * size > total and (top is None or a in titled or size == total)}


def parse(html: str) -> tuple[list[str], list[Block]]:
    """Paths of a page's containers, and its blocks outside all that is set aside.

    Names set aside blocks only, not words within a sentence. The header of an
    article or of the main element belongs to the text.
    """
    paths: list[str] = [""]
    blocks = [Block((0,))]
    # Open elements: tag, container number or -1, set aside, link.
    stack: list[tuple[str, int, bool, bool]] = []
    inside, links, at = (0,), 0, 0
    asides: tuple[Aside, ...] = ()
    mains: list[tuple[Aside, ...]] = []
    articles: dict[int, tuple[Aside, ...]] = {}
    headings: list[tuple[str, tuple[Aside, ...]]] = []

    def text(piece: str) -> None:
        if piece:
            blocks[-1].parts.append((unescape(piece), links > 0, asides))

    def cut() -> None:
        if blocks[-1].parts or blocks[-1].inside != inside:
            blocks.append(Block(inside))

    def close(depth: int) -> None:
        nonlocal inside, asides, links
        while len(stack) > depth:
            tag, number, set_aside, link = stack.pop()
            asides, links = asides[:-1] if set_aside else asides, links - link
            inside = inside[:-1] if number >= 0 else inside
            if tag in BLOCKS:
                cut()

    end = html.rfind(">") + 1
    for m in TOKEN.finditer(html, 0, end):
        text(html[at:m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
                if stack[depth][0] in CONTAINERS and tag not in BLOCKS:
                    break
            continue
        if tag == "br":
            text(" ")
        if tag in VOID:
            if tag == "hr":
                cut()
            continue
        if tag in BLOCKS:  # a block start ends an open paragraph, and a new item the last one
            ends = SELF_CLOSING.get(tag, {"p"}) | {"p"}
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in ends:
                    close(depth)
                    break
                if stack[depth][0] in BLOCKS:
                    break
        if len(stack) >= DEEPEST:
            if tag in BLOCKS:
                cut()
            continue
        classes, hidden, named = _attributes(m["attrs"])
        by_tag = tag in ASIDE_TAGS and not (tag == "header" and any(open_tag in ("article", "main")
                                                                    for open_tag, *_ in stack))
        by_name = hidden or (named and tag not in INLINE)
        set_aside, number = by_tag or (by_name and tag not in ("html", "body")), -1
        if set_aside:
            asides = (*asides, Aside(m.start(), by_tag and tag != "form"))
        if tag in CONTAINERS:
            number = len(paths)
            paths.append(f"{paths[inside[-1]]}/{tag}{'.' + classes if classes else ''}")
            inside = (*inside, number)
            if tag == "main" and not hidden:
                mains.append(asides)
            if tag == "article" and not set_aside:
                articles[number] = asides
        if tag in HEADINGS:
            headings.append((tag, asides))
        stack.append((tag, number, set_aside, tag == "a"))
        links += tag == "a"
        if tag in BLOCKS:
            cut()
    text(html[at:end] + UNFINISHED.sub("", html[max(at, end):]))
    stay = _wrappers(blocks, mains, articles, headings)
    for block in blocks:
        kept = [(piece, linked) for piece, linked, around in block.parts if stay.issuperset(around)]
        block.parts = [piece for piece, _ in kept]
        block.linked = sum(len(piece) for piece, linked in kept if linked)
    return paths, [b for b in blocks if b.parts]


def scores(paths: list[str], blocks: list[Block]) -> dict[str, float]:
    """Running text less links that each container path holds, as a share of the page."""
    weight = {}
    total = 0.0
    for block in blocks:
        size = len(" ".join("".join(block.parts).split()))
        value = size - 2.0 * min(block.linked, size)
        total += max(value, 0.0)
        for number in block.inside:
            weight[paths[number]] = weight.get(paths[number], 0.0) + value
    return {path: value / total for path, value in weight.items() if path and value > 0} if total else {}


def main_text(paths: list[str], blocks: list[Block], path: str | None) -> str:
    """Blocks inside the containers at ``path``, or in the page's own best ones."""
    if path not in paths:
        own = scores(paths, blocks)
        path = max(own, key=lambda p: (own[p], p.count("/"), p), default="")
    chosen = {number for number, known in enumerate(paths) if known == path}
    joined = (" ".join("".join(b.parts).split()) for b in blocks if not chosen.isdisjoint(b.inside))
    return "\n\n".join(piece for piece in joined if piece)


def container_scores(html: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("path", pa.string()), ("score", pa.float64())]))
    return pa.array(([{"path": p, "score": s} for p, s in scores(*parse(h.as_py() or "")).items()]
                     for h in html), kind)


def text_at(html: pa.Array, path: pa.Array) -> pa.Array:
    return pa.array((main_text(*parse(h.as_py() or ""), p.as_py())
                     for h, p in zip(html, path)), pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page, from its whole html.

    ``pages`` has page_id, url and html. Text is decoded, white space within a
    block is one space, and blocks are joined by an empty line. Returns one row
    for each input row: page_id, url, text and path (the host's winning path,
    null if no page of the host has text). Null or empty html gives an empty
    text; pages without a url share one vote; repeated pages each have a vote.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    scored = F.arrow_udf(container_scores, "array<struct<path:string,score:double>>")
    read = F.arrow_udf(text_at, "string")
    own = pages.select("page_id", "url", "html", host.alias("host"))
    votes = (own.select("host", F.explode(scored("html")).alias("c"))
             .groupBy("host", "c.path").agg(F.sum(F.col("c.score").cast("decimal(38,12)")).alias("score")))
    depth = F.size(F.split("path", "/")).alias("depth")
    winners = votes.groupBy("host").agg(F.max(F.struct("score", depth, "path")).alias("best")).select(
        "host", F.col("best.path").alias("path"))
    # Once written, their size is known: few paths are broadcast, and no page is shuffled.
    folder = new_work_dir(pages.sparkSession, "host-paths")
    winners.write.parquet(folder)
    winners = pages.sparkSession.read.schema(winners.schema).parquet(folder)
    return own.join(winners, "host", "left").select(
        "page_id", "url", read("html", "path").alias("text"), "path")

"""Extract the main text of web pages by the container that a host's pages agree on.

Every page looks for the container that holds its article whole.  That container's path of tags and
classes, with numbers generalised, is the page's vote.  Votes are summed per host, and each page is read again
by its host's winning path.  A page without that path uses its own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import store
from textsift.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p "
                   "pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("article blockquote body center dd div main section table tbody td tr".split())
#: Elements that never hold the article's text.
CHROME = frozenset("aside button dialog footer head iframe menu nav select title".split())
#: Class and id words of page furniture.
FURNITURE = frozenset("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
                      "consent cookie cookies disclaimer discussion disqus footer gdpr login masthead menu modal nav "
                      "navbar navigation newsletter notice notices notification pagination popup promo promoted "
                      "promotion related replies respond search share sharing sidebar signup social sponsor "
                      "sponsored subscribe toolbar topbar widget".split())
#: Those of readers' comments, which may be longer than the article.
COMMENTS = frozenset("comment comments discussion disqus replies respond".split())
#: An opening tag here ends an open element of the same group, as browsers do.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}

#: Elements of an article's headline, and the share of a page's prose that counts as nearly all.
HEADLINES, NEARLY_ALL = frozenset(("h1", "h2")), 0.9

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)(" + _ATTRIBUTES + r")>|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_PAIRS = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    """A paragraph: its text, how much of it is link text, its element, and the innermost part of the page around it."""

    text: str
    linked: int
    tag: str
    part: int

    @property
    def prose(self) -> int:
        return max(0, len(self.text) - 2 * self.linked)


class Part(NamedTuple):
    """An element that holds others: its generalised name, the part around it, and whether it looks like furniture.

    Elements that can't be an article's container have no name.  A part comes after the one around it.
    """

    name: str
    around: int
    looks: frozenset[str]


def _words(names: str) -> frozenset[str]:
    return frozenset(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()))


def _sums(blocks: list[Block], parts: list[Part]) -> list[int]:
    """Prose inside every part."""
    held = [0] * len(parts)
    for b in blocks:
        held[b.part] += b.prose
    for i in range(len(parts) - 1, 0, -1):
        held[parts[i].around] += held[i]
    return held


def page_blocks(html: str | None) -> tuple[list[Block], list[Part]]:
    """The page's paragraphs outside its furniture, and its parts."""
    html = html or ""
    parts, blocks = [Part("html", 0, frozenset())], []
    stack = [("html", 0, False, False)]  # tag, its part, whether it is hidden, whether an article is around it
    opened = Counter()
    pieces, linked, links = [], 0, 0

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text and not stack[-1][2]:
            blocks.append(Block(text, min(linked, len(text)), stack[-1][0], stack[-1][1]))
        pieces.clear()
        linked = 0

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at and not stack[-1][2]:
            pieces.append(html[at:m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            pieces.append(" ")
        if tag == "a":
            links = 0 if m[2] else 1
        if m[2]:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag in BLOCKS or tag in CHROME:
            if tag in VOID:
                continue
            if stack[-1][0] in IMPLIED_END.get(tag, ()) or stack[-1][0] == "p":
                opened[stack.pop()[0]] -= 1
            _, part, hidden, in_article = stack[-1]
            names = {k.lower(): a or b or c for k, a, b, c in _PAIRS.findall(m[4])} if m[4] else {}
            content = tag in ("html", "body", "article", "main")
            hidden = (hidden or tag in CHROME or tag == "header" and not in_article or "hidden" in names
                      or not content and not FURNITURE.isdisjoint(_words(names.get("role", ""))))
            looks = frozenset() if content else FURNITURE & _words(f"{names.get('class', '')} {names.get('id', '')}")
            if tag == "form":
                looks |= {tag}
            if tag in CONTAINERS or looks:
                kind = names.get("class", "") or names.get("id", "")
                name = re.sub(r"[0-9]+", "#", ".".join([tag, *sorted(kind.lower().split())]))
                parts.append(Part(name if tag in CONTAINERS else "", part, looks))
                part = len(parts) - 1
            stack.append((tag, part, hidden, in_article or tag in ("article", "main")))
            opened[tag] += 1
    if not stack[-1][2]:
        pieces.append(html[at:])
    end_block()
    return _without_furniture(blocks, parts), parts


def _without_furniture(blocks: list[Block], parts: list[Part]) -> list[Block]:
    """The blocks outside parts that look like furniture.

    Such a part is none if it holds most of the page's prose and no article or main stands outside it.
    """
    def outside(is_furniture) -> list[Block]:
        inside = [False]
        for i, p in enumerate(parts[1:], 1):
            inside.append(inside[p.around] or is_furniture(i, p))
        return [b for b in blocks if not inside[b.part]]

    blocks = outside(lambda i, p: not COMMENTS.isdisjoint(p.looks))
    held, articles = _sums(blocks, parts), [p.name.split(".")[0] in ("article", "main") for p in parts]
    for i in range(len(parts) - 1, 0, -1):
        articles[parts[i].around] += articles[i]
    return outside(lambda i, p: bool(p.looks) and (
        not held[i] or 2 * held[i] < held[0] or articles[i] < articles[0]))


def best_path(html: str | None) -> tuple[str | None, float]:
    """The path of the container that holds the article, and its share of the page's prose.

    Prose is text outside furniture, less link text.  The innermost container with nearly all of it is
    the core.  An ``article`` or ``main`` around the core is taken whole.  Otherwise containers further
    out count if they add a headline that the core lacks, or, below ``body``, paragraphs of their own.
    """
    blocks, parts = page_blocks(html)
    held = _sums(blocks, parts)
    if not held[0]:
        return None, 0.0
    core = max(i for i, n in enumerate(held) if n >= NEARLY_ALL * held[0] and parts[i].name)
    around = [core]
    while around[-1]:
        around.append(parts[around[-1]].around)
    around = [i for i in reversed(around) if parts[i].name]
    tags = [parts[i].name.split(".")[0] for i in around]
    marked = [i for kind in ("article", "main") for i, tag in enumerate(tags) if tag == kind]
    at = marked[0] if marked else len(around) - 1
    # how many of the containers around the core each part shares, and which of them is its innermost container
    depth, shared, inner = {part: i for i, part in enumerate(around, 1)}, [1], [0]
    for i, p in enumerate(parts[1:], 1):
        shared.append(depth.get(i, shared[p.around]))
        inner.append(i if p.name else inner[p.around])
    # for each container around the core: the first block, the first headline, whether it has paragraphs of its own
    never = len(blocks)
    first, headline, own = [never] * len(around), [never] * len(around), [False] * len(around)
    for k, b in enumerate(blocks):
        i = shared[b.part] - 1
        direct = inner[b.part] == around[i]
        first[i] = min(first[i], k)
        if b.tag in HEADLINES and (direct or tags[i] not in ("html", "body")):
            headline[i] = min(headline[i], k)
        own[i] |= direct and b.tag == "p" and b.prose > 0 and tags[i] not in ("html", "body")
    start, titled, below = min(first[at:]), min(headline[at:]) < never, at
    for i in reversed(range(at)):
        if not titled and headline[i] < start or own[i] and not marked:
            start, titled, below = min(first[i:below] + [start]), titled or min(headline[i:below]) < never, i
    at = below
    return ">".join(parts[i].name for i in around[:at + 1]), held[around[at]] / held[0]


def main_text(html: str | None, host_path: str | None) -> str:
    """The blocks inside ``host_path``, or inside the page's own best container, two line breaks apart."""
    blocks, parts = page_blocks(html)
    for path in (host_path, None):
        names = (path or best_path(html)[0] or "").split(">")
        # how many names of the path lead to each part; -1 where it left the path
        led = [1 if names[0] == "html" else -1]
        for p in parts[1:]:
            n = led[p.around]
            led.append(n if n in (-1, len(names)) or not p.name else n + 1 if names[n] == p.name else -1)
        inside = [b.text for b in blocks if led[b.part] == len(names)]
        if inside:
            return "\n\n".join(inside)
    return "\n\n".join(b.text for b in blocks)


def host(url: F.Column) -> F.Column:
    """Lower-case host of an address, without port; null where there is none."""
    name = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return F.when(name != "", name)


def host_paths(pages: DataFrame) -> DataFrame:
    """host and ``path``, the container path with the most votes of its pages."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("path string, weight double")
    def vote(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_path(h) for h in htmls], columns=["path", "weight"])

    return (pages.select(host(F.col("url")).alias("host"), vote("html").alias("vote"))
            .filter("host is not null and vote.path is not null")
            .groupBy("host", "vote.path").agg(F.sum("vote.weight").alias("votes"))
            .groupBy("host").agg(F.max_by("path", F.struct(F.round("votes", 6), "path")).alias("path")))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars and the host's path for every page.

    A page without an address or a vote on its host goes by its own best container.  Null and empty
    pages have empty text.  Repeated rows repeat and vote again; other columns are ignored.
    """
    winners = store(host_paths(pages), "host-paths").withColumnRenamed("host", "_host")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, paths in batches:
            yield pd.Series([main_text(h, p) for h, p in zip(htmls, paths)], dtype=object)

    return (pages.select("page_id", "url", "html").join(winners, host(F.col("url")) == F.col("_host"), "left")
            .select("page_id", "url", text("html", "path").alias("text"), "path")
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"),
                    F.col("path").alias("host_path")))

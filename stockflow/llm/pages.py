"""Main text of web pages.

A page is read into blocks of text, without the parts that its own markup names
as something else (menus, footers, adverts, forms, comments and so on). If the
page marks its article, those blocks are the main text. If not, the page is
compared with its nearest neighbours by URL on the same host that have another
main text: their lines are aligned by longest common subsequence, and lines that
both have, being part of the site rather than of the page, are deleted. Copies
and near-copies of the page (print views, say) are passed over, as they share
its main text too.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.columns import add_from_text
from stockflow.llm.neighbours import sorted_places
from stockflow.llm.shipping import ready

# Comments, declarations, and tags with their attributes; a quoted value may hold ">".
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math"}
SKIPPED = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "object", "audio", "video", "canvas"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "ol", "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class, id or role that name a part beside the main text.
BESIDE = re.compile(
    r"(?:^|[\s\"'_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|side|menu|nav|navbar|"
    r"navigation|breadcrumbs?|footer|comments?|disqus|replies|related|share|sharing|social|pagination|pager|search|login)(?=$|[\s\"'_-])", re.I)
# The same inside a marked article, as whole names: there, longer names and most ids speak of the text itself.
BESIDE_IN_ARTICLE = {
    "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner", "popup", "modal", "newsletter", "subscribe", "sidebar", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "comments", "disqus", "disqus_thread", "replies", "related", "share", "sharing", "social", "pagination", "pager",
}
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"\bhidden(?=$|[\s=/])|display\s*:\s*none", re.I)
HEADINGS, CELLS, ROW_GROUPS = {"h1", "h2", "h3", "h4", "h5", "h6"}, {"td", "th"}, {"tbody", "thead", "tfoot"}
ROWS = CELLS | ROW_GROUPS | {"tr", "table"}
CONTAINERS = BLOCKS | SKIPPED | ROW_GROUPS
SCOPES = {"table", "td", "th", "caption", "object"}
# Elements whose end tag may be omitted: by start tag, those that it ends, and those that it doesn't look beyond.
ENDED_BY = {name: [({"p"}, SCOPES | {"button"})] for name in CONTAINERS - ROWS - {"body", "caption", "select", "button", "object", "audio", "video", "canvas"} | {"table"}}
for _names in ({"li"}, {"dd", "dt"}):
    for _name in _names:
        ENDED_BY[_name].insert(0, (_names, CONTAINERS - _names - {"address", "div", "p"}))
ENDED_BY |= {name: [(CELLS, {"tr", "table"})] for name in CELLS} | {"tr": [(CELLS | {"tr"}, {"table"})]}
ENDED_BY |= {name: [(ROWS - {"table"}, {"table"})] for name in ROW_GROUPS}
# Pages compared in one task.
COMPARED = 512
# How many pages before and after it a page is compared with, until one with another main text is found.
NEAR = 64


class OpenElements:
    """The elements around a place in a page, ended where HTML ends them, with or without an end tag."""

    def __init__(self):
        self.names: list[str] = []
        self.held: Counter[str] = Counter()

    def _end(self, ended: set[str], around: set[str], outermost: bool) -> None:
        """End the nearest or outermost element in ``ended`` that no element in ``around`` shields, and all inside it."""
        if not any(self.held[name] for name in ended):
            return
        cut = len(self.names)
        for i in range(len(self.names) - 1, -1, -1):
            if self.names[i] in ended:
                cut = i
                if not outermost:
                    break
            elif self.names[i] in around:
                break
        self.held.subtract(self.names[cut:])
        del self.names[cut:]

    def follow(self, name: str, ends: bool) -> int:
        """Apply a start or end tag; returns how many of the elements open before it still are."""
        if ends:
            if name in ROWS:
                around = {"table"}
            elif name in CONTAINERS:
                around = SCOPES | {"p": {"button"}, "li": {"ul", "ol", "menu"}}.get(name, set())
            else:
                around = CONTAINERS
            self._end(HEADINGS if name in HEADINGS else {name}, around, False)
            return len(self.names)
        for ended, around in ENDED_BY.get(name, ()):
            self._end(ended, around, True)
        left = len(self.names)
        if name not in VOID:
            self.names.append(name)
            self.held[name] += 1
        return left


def _named_beside(name: str, attributes: str, within: bool) -> bool:
    """Whether an element's attributes hide it or name it as a part beside the main text."""
    for kind, value in NAMED.findall(attributes):
        value = value[0 if value[0] not in "\"'" else 1 :].rstrip("\"'")
        if not within:
            if BESIDE.search(value):
                return True
        # Only a div has its id for the layout; headings, sections and so on have theirs as targets of links.
        elif (kind.lower() != "id" or name == "div") and not BESIDE_IN_ARTICLE.isdisjoint(value.lower().split()):
            return True
    return bool(HIDDEN.search(attributes))


def blocks(source: str) -> tuple[bool, list[str]]:
    """Whether the page marks an article, and the blocks of it, or else of the whole page, in order."""
    inside: list[str] = []
    outside: list[str] = []
    line: list[str] = []
    opened = OpenElements()
    at = within = 0
    # While a part is skipped: how many elements are around it.
    skipped: int | None = None
    marked = False

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            (inside if within else outside).append(text)
        line.clear()

    while tag := TAG.search(source, at):
        if skipped is None:
            line.append(source[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW and not tag[1] and not tag[3].endswith("/"):
            # What looks like a tag in such a part is text.
            ending = re.compile(rf"</{re.escape(name)}[^>]*>|\Z", re.I).search(source, at)
            at = ending.end()
            continue
        left = opened.follow(name, bool(tag[1]))
        if skipped is not None:
            if left > skipped:
                continue
            skipped = None
        if not tag[1] and name not in VOID:
            attributes = tag[3]
            beside = name in SKIPPED or name == "header" and not within
            if not beside and attributes and name not in ("html", "body", "article", "main"):
                beside = _named_beside(name, attributes, within > 0)
            if beside:
                close()
                if attributes.endswith("/"):
                    opened.follow(name, True)
                else:
                    skipped = left
                continue
        if name in BLOCKS:
            close()
            if name in ("article", "main"):
                marked = True
                within = max(0, within + (-1 if tag[1] else 1))
        elif name == "br":
            line.append(" ")
    if skipped is None:
        line.append(source[at:])
    close()
    return marked, inside if marked else outside


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of the lines of both."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    where: dict[str, list[int]] = {}
    for j in range(len(b) - end - 1, start - 1, -1):
        where.setdefault(b[j], []).append(j)
    # The longest rising run of matching places: for each length, its lowest last place.
    lowest: list[int] = []
    last: list[tuple | None] = []
    for i in range(start, len(a) - end):
        for j in where.get(a[i], ()):
            k = bisect_left(lowest, j)
            step = (i, last[k - 1] if k else None)
            if k == len(lowest):
                lowest.append(j)
                last.append(step)
            elif j < lowest[k]:
                lowest[k], last[k] = j, step
    found = {*range(start), *range(len(a) - end, len(a))}
    step = last[-1] if last else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def other_texts(pages: list[set[str]], i: int, first: int, last: int, having: Counter[str]) -> list[int]:
    """The nearest page before and after page ``i``, from ``first`` to before ``last``, that is no near-copy of it, if any.

    A line counts by its length and by how few of these pages have it
    (``having``). Pages are near-copies if over half of what page ``i`` has is
    on the other too, and is more than a trifle there (as lines of the site are).
    """
    weight = lambda lines: sum(len(line) * math.log((last - first + 1) / having[line]) for line in lines)
    own, found = weight(pages[i]), []
    for side in (range(i - 1, first - 1, -1), range(i + 1, last)):
        for j in side:
            shared = weight(pages[i] & pages[j])
            if shared <= own / 2 or shared <= weight(pages[j]) / 20:
                found.append(j)
                break
    return found


def _difference(size: int):
    """Deletes the lines that a page shares with its nearest neighbours of another main text on its host."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        hosts, pages, places = frame["host"].tolist(), [list(lines) for lines in frame["lines"]], frame["place"].tolist()
        sets, having, first, last, out = [set(lines) for lines in pages], Counter(), 0, 0, []
        for i, (place, block) in enumerate(zip(places, frame["block"])):
            # Pages from first to before last are near page i on its host.
            while last < len(pages) and last <= i + NEAR and (last <= i or hosts[last] == hosts[i]):
                having.update(sets[last])
                last += 1
            while first < i and (first < i - NEAR or hosts[first] != hosts[i]):
                having.subtract(sets[first])
                first += 1
            if place // size == block:
                others = other_texts(sets, i, first, last, having) if hosts[i] else []
                shared = set().union(*(shared_lines(pages[i], pages[j]) for j in others))
                out.append((place, "\n".join(x for k, x in enumerate(pages[i]) if k not in shared)))
        return pd.DataFrame(out, columns=["row", "text"])

    return run


def main_text(pages: DataFrame) -> DataFrame:
    """Add the main text to page_id, url and html; html is replaced by text.

    Null and empty pages have an empty text. Pages without a host are compared
    with none.
    """
    ready(pages.sparkSession)

    def make():
        def compute(sources: pa.Array) -> list[pa.Array]:
            marked, lines = zip(*[blocks(s.as_py()) for s in sources])
            return [pa.array(marked), pa.array(lines, pa.list_(pa.string()))]

        return compute

    fields = [T.StructField("marked", T.BooleanType()), T.StructField("lines", T.ArrayType(T.StringType()))]
    read = add_from_text(pages.select("page_id", "url", "html"), "html", make, fields).drop("html").checkpoint()
    done = read.where("marked or size(lines) = 0").select("page_id", "url", F.array_join("lines", "\n").alias("text"))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    unmarked = read.where("not marked and size(lines) > 0").select(
        "page_id", "url", "lines", F.coalesce(host, F.lit("")).alias("host"), path.alias("path"), F.sha2(F.array_join("lines", "\n"), 256).alias("digest"))
    # Equal pages of a host are compared once.
    unique = unmarked.groupBy("host", "digest").agg(F.min(F.struct("path", "url")).alias("at"), F.first("lines").alias("lines")).select("host", "digest", "lines", "at.*")
    placed = sorted_places(unique, ["host", "path", "url", "digest"], "place").checkpoint()
    block = lambda place: F.floor(place / COMPARED)
    compared = placed.select("host", "lines", "place", F.explode(F.sequence(block(F.col("place") - NEAR), block(F.col("place") + NEAR))).alias("block"))
    texts = compared.groupBy("block").applyInPandas(_difference(COMPARED), "row long, text string")
    by_digest = placed.join(texts, placed["place"] == texts["row"]).select("host", "digest", "text")
    rest = unmarked.join(by_digest, ["host", "digest"]).select("page_id", "url", "text")
    return done.unionByName(rest)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    found = main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

"""The main text of web pages: markup where it speaks, and comparison with the nearest page of the site where it is silent.

A page is read as lines, the text between block-level tags.  An ``article`` or ``main`` element marks its lines as content; menus,
headers, footers, sidebars, notices, adverts, forms and reader comments mark theirs as furniture.  A form may hold an article, and anything may hold ``main``.  For pages without such a content element, the
page with the nearest URL path on the same host tells the rest: lines on the longest common subsequence of both
pages belong to the site and go.

Only such pages are sent anywhere.  They are numbered by host and path over all tasks and joined to their neighbours by
number, so a host of any size is split.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.functions.ordered import count_below
from palestra.workspace import checkpoint_root

#: Elements whose content is never text of the page.
UNREAD = "script|style|noscript|template|iframe|svg|object|select|textarea|button|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})\b(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*)>|<[!?/][^<>]*>|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements within a line; all others end it.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = set("nav footer aside form menu dialog".split())
CONTENT = {"article", "main"}
#: Names in ``class``, ``id`` and ``role`` that tell furniture, alone or with a word for its place or form.  Others, such as ``has-sidebar``, do not.
NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|user|reader|customer|top|bottom|post|entry|article|global|primary|secondary)[-_])?(?:(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter"
    r"|notices?|popup|promo|promoted|related|replies|share|sharing|sidebar|social|sponsor|sponsored|subscribe|widget)(?:[-_]|(?!\S)))+"
    r"(?:(?:area|articles|bar|block|body|box|consent|container|content|label|message|modal|overlay|text|thread|wrap|wrapper|buttons?|form|icons|items?|links?|lists?|posts|section|slot|stories|unit|\d+)(?:[-_]|(?!\S)))*(?!\S)"
)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def page_lines(html: str) -> list[tuple[str, bool | None]]:
    """The lines of a page, each with whether it is content; None if the markup does not tell."""
    lines: list[tuple[str, bool | None]] = []
    pieces: list[str] = []
    open_: list[tuple[str, bool | None, bool, bool]] = []
    counts: Counter = Counter()  # of the open elements by name
    kind: bool | None = None
    shut = False  # whether an article is furniture too, as a teaser or a comment is
    left_out = False  # inside a part of a line that is furniture

    def end_line() -> None:
        if line := " ".join(unescape("".join(pieces)).split()):
            lines.append((line, kind))
        pieces.clear()

    def close(tag: str) -> None:
        nonlocal kind, shut, left_out
        while counts[tag]:
            name, kind, shut, left_out = open_.pop()
            counts[name] -= 1
            if name == tag:
                return

    for unread, closing, tag, attributes, text in TOKEN.findall(html):
        if text:
            if not left_out:
                pieces.append(text)
        elif tag:
            tag = tag.lower()
            inline = tag in INLINE
            if not inline:
                end_line()
            if closing:
                close(tag)
                continue
            if tag in VOID or tag in {"html", "body"}:
                continue
            if not inline:
                close("p")
            if tag == "li" and next((name for name, *_ in reversed(open_) if name in {"li", "ul", "ol", "menu"}), "") == "li":
                close("li")
            named = " ".join("".join(x) for x in LABELS.findall(attributes)).lower() if attributes else ""
            furniture = bool(named and NAMES.search(named)) and tag not in CONTENT
            if inline and not (furniture or left_out):
                continue
            open_.append((tag, kind, shut, left_out))
            counts[tag] += 1
            if inline:
                left_out = True
            elif tag in FURNITURE or (tag == "header" and not kind) or furniture:
                kind, shut = False, shut or tag != "form"  # a form may wrap the whole page
            elif tag == "main" or (tag == "article" and not shut):
                kind, shut = True, False
        elif unread:
            pieces.append(" ")
    end_line()
    return lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """The places in ``a`` of a longest common subsequence with ``b``."""
    where: dict[str, list[int]] = defaultdict(list)
    for j in range(len(b) - 1, -1, -1):
        where[b[j]].append(j)
    ends: list[int] = []  # where in b the best subsequence of each length ends
    last: list[tuple] = []
    for i, line in enumerate(a):
        for j in where.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(link)
            else:
                ends[k], last[k] = j, link
    found, link = set(), last[-1] if last else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _read(pages: DataFrame) -> DataFrame:
    """``text`` of the pages whose markup tells it, or else the ``lines`` of which it does not."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, unsure = [], []
            for html in batch["html"]:
                lines = page_lines(html.as_py() or "")
                content = [line for line, kind in lines if kind]
                rest = [] if content else [line for line, kind in lines if kind is None]
                texts.append(None if rest else " ".join(content))
                unsure.append(rest or None)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(unsure, pa.list_(pa.string()))], names=["page_id", "url", "text", "lines"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, lines array<string>")


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """The different ``pages`` of each host with the one before and the one after by host and path, as structs; null at the ends."""
    pages = pages.withColumns({"page": F.struct("host", "path", "lines"), "number": F.monotonically_increasing_id()}).drop("lines").checkpoint()
    places = count_below(pages.select("number", F.struct("host", "path", "same", "number").alias("key"), F.lit(1).alias("one")), "key", "one", "place")
    placed = pages.join(places.select("number", "place"), "number")
    beside = lambda name, step: placed.select((F.col("place") + step).alias("place"), F.col("page").alias(name))
    return placed.join(beside("before", 1), "place", "left").join(beside("after", -1), "place", "left").select("host", "same", "page", "before", "after")


def own_lines(page: dict, before: dict | None, after: dict | None) -> list[str]:
    """The lines of ``page`` that it does not share with the neighbour on its host whose path begins alike for longer."""
    near = [p for p in (before, after) if p and page["host"] and p["host"] == page["host"]]
    nearest = max(near, key=lambda p: len(commonprefix([p["path"], page["path"]])), default={"lines": []})
    shared = common_lines(page["lines"], nearest["lines"])
    return [line for i, line in enumerate(page["lines"]) if i not in shared]


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each page: its blocks in order, joined by one space.

    A null html or a page without text gives an empty text.  Pages with equal lines on one host count as one page, which is compared with the nearest other
    one, so a page that is stored twice keeps its text.  Pages without a host in their URL are compared with none.
    """
    checkpoint_root(pages.sparkSession)
    address = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract("url", address, i), F.lit("")) for i in (1, 2))
    read = _read(pages)
    unsure = read.where("text is null").select("page_id", "url", "lines", host.alias("host"), path.alias("path"), F.unhex(F.sha2(F.array_join("lines", "\n"), 256)).alias("same"))
    different = unsure.groupBy("host", "same").agg(F.min(F.struct("path", "lines")).alias("first")).select("host", "same", "first.*")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(own_lines(*[x.as_py() for x in row])) for row in zip(batch["page"], batch["before"], batch["after"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["host"], batch["same"], pa.array(texts, pa.string())], names=["host", "same", "text"])

    texts = _with_neighbours(different).mapInArrow(compared, "host string, same binary, text string")
    rest = unsure.select("page_id", "url", "host", "same").join(texts, ["host", "same"]).select("page_id", "url", "text")
    return read.where("text is not null").drop("lines").union(rest)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))

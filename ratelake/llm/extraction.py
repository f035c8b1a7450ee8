"""Main text of web pages by the distribution of text over line blocks.

Parts that pages mark as something else than the article (menus, forms, adverts,
comments and so on) are removed first.  The markup is stripped, which leaves one
line for each block of the page.  What stands in ``article`` or ``main``
elements is the article, if it is most of the text.  Else the text lengths,
not counting links, are summed over a sliding window of lines: the article begins
where the sums first surge and ends where they last dive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html import unescape
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratelake.llm.common import read_table

WINDOW = 3
#: The sum of a window that counts as a surge, and the share of the page's largest sum that is enough on pages of little text.
SURGE = 80
SURGE_SHARE = 0.25

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-z][^>]*+>", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none", re.IGNORECASE)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html li main menu nav ol option p pre section summary table tbody tfoot thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that divide a page into parts.
_CONTAINERS = frozenset("div section table".split())
#: Elements that end where the next block begins, if they have no end tag.
_OPEN_ENDED = frozenset("p li dt dd tr option".split())
#: Elements that never hold an article, however much text they have.
_CONTROLS = frozenset("button select head".split())
_NOT_ARTICLE = frozenset("nav aside footer form menu dialog button select head".split())
#: Words in class names, ids and roles of parts that aren't the article.
_OTHER_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert popup"
    " modal overlay sidebar widget widgets related recommended share sharing social newsletter subscribe signup login comment comments discussion"
    " commentlist replies respond disqus menu nav navbar navigation breadcrumb breadcrumbs footer header masthead toolbar pagination pager search copyright"
    " complementary contentinfo".split())

#: Elements whose ids are anchors to link to, and say what the text is about rather than what part of the page it is.
_ANCHORED = _HEADINGS | frozenset("p a b i em strong span code mark dfn cite dt dd li figure blockquote".split())


def _ends(tokens: list[re.Match]) -> dict[int, int]:
    """The place of the end tag of each start tag that has one."""
    opened: dict[str, list[int]] = {}
    ends = {}
    for i, token in enumerate(tokens):
        if tag := token["tag"]:
            stack = opened.setdefault(tag.lower(), [])
            if not token["end"]:
                stack.append(i)
            elif stack:
                ends[stack.pop()] = i
    return ends


def _is_other(tag: str, rest: str, inside: bool) -> bool:
    if tag in _NOT_ARTICLE or tag == "header" and not inside:
        return True
    if tag in ("html", "body", "main", "article") or "=" not in rest and "hidden" not in rest.lower():
        return False
    words = []
    for name, *values in _NAMED.findall(rest):
        value = "".join(values).lower()
        if name.lower() != "id" or tag not in _ANCHORED and not (inside and tag == "section" and value not in ("comments", "respond")):
            words += re.findall(r"[a-z]+", value)
    if inside and tag == "header":
        words = [w for w in words if w != "header"]
    return bool(_HIDDEN.search(rest)) or not _OTHER_PARTS.isdisjoint(words)


def _text_before(html: str, tokens: list[re.Match]) -> list[int]:
    """The length of the text outside links and controls before each token, and in all."""
    lengths, at, skipped = [], 0, ""
    for token in tokens:
        lengths.append(0 if skipped else len("".join(html[at:token.start()].split())))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not skipped and not token["end"] and (tag == "a" or tag in _CONTROLS):
            skipped = tag
        elif tag == skipped and token["end"] or skipped == "a" and tag in _BLOCKS:
            skipped = ""
    return list(accumulate([*lengths, len("".join(html[at:].split()))]))


class Line(NamedTuple):
    text: str
    #: The length of the text outside links.
    length: int
    #: Whether an article or main element holds the line.
    marked: bool
    #: The level of a heading, or 0.
    heading: int
    #: Which of the page's article elements holds the line, counting from 1, or 0.
    article: int


def page_lines(html: str) -> tuple[list[Line], set[int]]:
    """The lines of a page, and the places where an element of several lines begins or ends."""
    # All markup ends by the last ">", but for a comment that is never closed.
    last = html.rfind(">") + 1
    html = html[:last] + html[last:].partition("<!--")[0]
    tokens = list(_TOKEN.finditer(html, 0, last))
    ends = _ends(tokens)
    bodies = [i for i, t in enumerate(tokens) if (t["tag"] or "").lower() in ("article", "main") and not t["end"]]
    before = [] if bodies else _text_before(html, tokens)
    lines: list[Line] = []
    breaks: set[int] = set()
    opened: dict[int, int] = {}
    parts: list[str] = []
    inside, linked, at, i, in_link, heading = 0, 0, 0, 0, False, 0
    articles, depth = 0, 0

    def close() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append(Line(text, max(0, len(text) - linked), inside > 0, heading, articles if depth else 0))
        parts.clear()
        linked = 0

    def holds_article(start: int, end: int) -> bool:
        if bodies:
            body = bisect_left(bodies, start)
            return body < len(bodies) and bodies[body] < end
        return 2 * (before[end] - before[start]) > before[-1]

    while i < len(tokens):
        token = tokens[i]
        text = html[at:token.start()]
        parts.append(text)
        linked += len(text) if in_link else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        elif tag in _BLOCKS:
            close()
            in_link = False
            heading = int(tag[1]) if tag in _HEADINGS and not token["end"] else 0
            if tag in _CONTAINERS and i in ends:
                opened[ends[i]] = len(lines)
            elif len(lines) - (first := opened.get(i, len(lines))) > 1:
                breaks |= {first, len(lines)}
        if tag in ("article", "main"):
            step = -1 if token["end"] else 1
            inside = max(0, inside + step)
            if tag == "article":
                articles += step > 0 and not depth
                depth = max(0, depth + step)
        elif tag and not token["end"] and _is_other(tag, token["rest"], inside > 0):
            end = ends.get(i)
            if end is None and tag in _OPEN_ENDED:
                end = next((j for j in range(i + 1, len(tokens)) if (tokens[j]["tag"] or "").lower() in _BLOCKS), len(tokens)) - 1
                if bodies or not holds_article(i, min(end + 1, len(tokens))):
                    at = tokens[end + 1].start() if end + 1 < len(tokens) else len(html)
                    i = end
            elif end is not None and (tag in _CONTROLS or not holds_article(i, end)):
                at = tokens[end].end()
                i = end
        i += 1
    parts.append(html[at:])
    close()
    return lines, breaks


def article_range(lines: list[Line], breaks: set[int]) -> tuple[int, int]:
    """From the first surge of the text to its last dive.

    The sums fall to nothing where an element of several lines begins or ends,
    but not below a heading, and where as many lines as a window has are links.
    A page of links only is taken whole.
    """
    bodies: list[tuple[int, int]] = []
    edges = sorted({0, len(lines)} | {b for b in breaks if b and not lines[b - 1].heading})
    for start, stop in pairwise(edges):
        first = start
        for has_text, group in groupby(range(start, stop), lambda k: lines[k].length > 0):
            links = list(group)
            if not has_text and len(links) >= WINDOW:
                bodies.append((first, links[0]))
                first = links[-1] + 1
        bodies.append((first, stop))
    sums = [max((sum(x.length for x in lines[k:min(k + WINDOW, stop)]) for k in range(start, stop)), default=0) for start, stop in bodies]
    if not any(sums):
        return 0, len(lines)
    least = min(SURGE, SURGE_SHARE * max(sums))
    surging = [body for body, most in zip(bodies, sums) if most >= least]
    start, stop = surging[0][0], surging[-1][1]
    # The page's title may stand apart from the text, with a line on its author or date between them.
    title = next((k for k in range(start - 1, -1, -1) if lines[k].heading == 1), start)
    if all(x.length for x in lines[title:start]):
        start = title
    return start, stop


def without_teasers(lines: list[Line]) -> list[Line]:
    """Leave out other article elements where one has most of their text; these lead to other pages."""
    lengths = Counter()
    for line in lines:
        if line.article:
            lengths[line.article] += line.length
    for article, length in lengths.most_common(1):
        if 2 * length > lengths.total():
            return [line for line in lines if line.article in (0, article)]
    return lines


def main_text(html: str | None) -> str:
    """The article of a page, one line a block; empty if the page has no text."""
    lines, breaks = page_lines(html or "")
    marked = [line for line in lines if line.marked]
    if marked and 2 * sum(x.length for x in marked) >= sum(x.length for x in lines):
        lines = without_teasers(marked)
    else:
        start, stop = article_range(lines, breaks)
        lines = lines[start:stop]
    return "\n".join(line.text for line in lines)


@F.pandas_udf(StringType())
def extracted(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length; empty for a page without any."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))

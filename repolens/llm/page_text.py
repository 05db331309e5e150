"""Main text of web pages: what a page does not share with its neighbour by URL.

Markup that is never main text (menus, headers, footers, forms, scripts and
the like) goes first. Pages of a host are then put in the order of their paths,
because neighbours there are usually made from one template. The text lines of
a page and its neighbour are aligned by their longest common subsequence, and
shared lines are deleted. Lines inside an article element are the page's own by
its markup and stay, also where two pages carry the same article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from html.parser import HTMLParser
from itertools import zip_longest
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN = {"article", "main"}
ASIDE = {
    "nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "head",
    "title", "svg", "iframe", "object", "button", "select", "textarea", "dialog", "menu",
}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
    "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "script", "small", "span", "strike", "strong",
    "style", "sub", "sup", "svg", "template", "time", "tt", "u", "var", "wbr",
}
# Names of classes and roles, and of ids of plain containers, that mark what is not main text. A
# name counts as a whole, so "has-sidebar" and "related-work" do not.
_NAMES = (
    r"ads?|advert\w*|sponsored|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|menu|nav(bar|igation)?|"
    r"breadcrumbs?|comments?|social|share|sharing|related|promo\w*|popup|modal|complementary|contentinfo|search"
)
MARKED = re.compile(
    rf"((site|page|main|top|left|right|user|post|article|cookie|social)[-_]+)?({_NAMES})"
    rf"([-_]+({_NAMES}|area|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|posts?|section|widget|wrapper))*"
)
CONTAINERS = {"div", "ul", "ol"}
HOLDERS = MAIN | {"html", "body"}
COMMENT = {"comment", "comments", "comment-body"}
# Elements that end where one of their kind begins, unless one of the second set lies between them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
# A paragraph ends where any other block begins.
PARAGRAPH = ({"p"}, {"table", "button", "object"} | MAIN)
#: Marked elements are no main text only if they leave one part in so many of the page's text.
LEAST_LEFT = 10

#: A page of whose text less than one part in so many is left beside another one is its near copy.
COPIED = 4
#: Pages before and after one among which a page to compare it with is looked for.
NEIGHBOURS = 8

Line = tuple[str, bool]


class PageLines(HTMLParser):
    """Collects (line, is_main, marks) for each text block outside of ASIDE elements.

    ``is_main`` is None, "main" or "article"; ``marks`` numbers the MARKED elements around the block.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str | None, tuple[int, ...]]] = []
        # Open elements: tag, whether their text is dropped, is_main and marks.
        self._open: list[tuple[str, bool, str | None, tuple[int, ...]]] = [("", False, None, ())]
        self._text: list[str] = []
        self._marks = 0

    def flush(self) -> None:
        line = " ".join("".join(self._text).split())
        if line:
            self.lines.append((line, *self._open[-1][2:]))
        self._text = []

    def _end_open(self, kinds: set[str], borders: set[str]) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in borders:
                return
            if self._open[i][0] in kinds:
                del self._open[i:]
                return

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag not in INLINE:
            self.flush()
            if tag not in VOID or tag == "hr":
                self._end_open(*PARAGRAPH)
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        _, hidden, main, marks = self._open[-1]
        given = {k: (v or "").lower().split() for k, v in attrs}
        names = given.get("class", []) + given.get("role", []) + (given.get("id", []) if tag in CONTAINERS else [])
        comment = tag == "article" and bool(COMMENT & set(given.get("class", [])))
        if comment or tag not in HOLDERS and any(map(MARKED.fullmatch, names)):
            self._marks += 1
            marks += (self._marks,)
        elif tag in MAIN:
            # An article is not part of a menu or advert that was left open before it.
            hidden, main, marks = False, "article" if "article" in (tag, main) else "main", () if not main else marks
        # An article's own header holds its title.
        own = tag in ASIDE and not (tag == "header" and main == "article")
        self._open.append((tag, hidden or own, main, marks))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)


def lines_of(html: str | None) -> list[Line]:
    """Lines in order that may be main text, and whether each lies in an article.

    With an article or main element, these are the lines in it. A marked
    element that holds nearly all text is the page's frame, and its mark is ignored.
    """
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    lines = parser.lines
    if any(main for _, main, marks in lines if not marks):
        lines = [line for line in lines if line[1]]
    ignored: set[int] = set()
    size = sum(len(text) for text, _, _ in lines)
    while True:
        left = [line for line in lines if ignored.issuperset(line[2])]
        if LEAST_LEFT * sum(len(text) for text, _, _ in left) >= size:
            return [(text, main == "article") for text, main, _ in left]
        held: dict[int, int] = {}
        for text, _, marks in lines:
            for mark in set(marks) - ignored:
                held[mark] = held.get(mark, 0) + len(text)
        ignored.add(max(held, key=lambda mark: (held[mark], -mark)))


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    places: dict[str, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """A page's main lines, joined by empty lines.

    Of the neighbours, nearest first, the first one that is no near copy of the
    page is compared. What both share goes, except for lines of an article.
    """
    own = [line for line, _ in lines]
    size = sum(map(len, own))
    for other in neighbours:
        if all(article for _, article in lines):
            break
        shared = shared_lines(own, [line for line, _ in other])
        if COPIED * sum(len(own[i]) for i in shared) <= (COPIED - 1) * size:
            return "\n\n".join(line for i, (line, article) in enumerate(lines) if article or i not in shared)
    return "\n\n".join(own)


def address(url: str | None) -> tuple[str, str]:
    """Host and path of a URL; of one that can't be read, an empty host."""
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or "").removeprefix("www."), parts.path
    except ValueError:
        return "", url or ""


def page_texts(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text), one for each row of ``pages``.

    A page is compared with the nearest of up to ``NEIGHBOURS`` pages on each
    side that is no near copy of it. Pages without a host, and pages that have
    no such neighbour in their partition, are compared with none. Null and empty pages have an empty text. Other columns are ignored.
    """
    columns = ["page_id", "url", "html"]

    def place(batches):
        for batch in batches:
            found = [address(url) for url in batch["url"]]
            yield batch.assign(host=[x[0] for x in found], path=[x[1] for x in found])

    def extract(batches):
        # Pages of one host: those that are done, and those that wait for the ones behind them.
        done: deque = deque(maxlen=NEIGHBOURS)
        waiting: deque = deque()

        def finished() -> tuple:
            page_id, url, host, lines = waiting.popleft()
            both = zip_longest(reversed(done), list(waiting)[:NEIGHBOURS])
            near = [page[3] for pair in both for page in pair if page and host and page[2] == host]
            done.append((page_id, url, host, lines))
            return page_id, url, main_text(lines, near)

        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                waiting.append((row.page_id, row.url, row.host, lines_of(row.html)))
                if len(waiting) > NEIGHBOURS:
                    rows.append(finished())
            yield pd.DataFrame(rows, columns=["page_id", "url", "text"])
        yield pd.DataFrame([finished() for _ in range(len(waiting))], columns=["page_id", "url", "text"])

    chosen = pages.select(*columns)
    placed = chosen.select("*", F.lit("").alias("host"), F.lit("").alias("path"))
    ordered = (
        chosen.mapInPandas(place, placed.schema)
        .repartitionByRange("host", "path", "page_id")
        .sortWithinPartitions("host", "path", "page_id")
    )
    schema = chosen.select("page_id", "url", F.lit("").alias("text")).schema
    return ordered.mapInPandas(extract, schema)

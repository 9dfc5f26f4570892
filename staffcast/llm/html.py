"""Main text of web pages from flat text blocks.

A page is read as a flat list of text blocks.  Each block is described by its word count and link
density, those of its neighbours, and whether it lies in an article or in a container marked as
something else.  A decision tree trained on the small table below tells text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.llm.trees import Node, fit_tree, predict

#: Elements whose content is never shown as text, or is input rather than text.
HIDDEN = "script|style|title|noscript|template|svg|iframe|object|select|textarea|button"
#: Those that hold plain characters, so that one without a closing tag runs to the end of the page.
RAW = frozenset(("script", "style", "title", "textarea"))
#: Elements that run inside a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
ARTICLES = frozenset(("article", "main"))
ASIDES = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog"))
CONTAINERS = ARTICLES | ASIDES | frozenset("div section ul ol dl table tr td th blockquote figure details fieldset body".split())
#: Names in a container's class, id or role that mark it as something other than the article.
MARKS = (
    r"(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|login"
    r"|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|recommended|related|replies|respond|search|share|sharing"
    r"|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widget)"
)
_MARK = re.compile(MARKS, re.I)
_MARKED_PART = re.compile(rf"(?:^|[_-]){MARKS}(?:$|[_-])", re.I)
#: Names that tell what a page has, lacks or is about, such as ``has-sidebar``.
_STATE = re.compile(r"(?:has|no|not|is|with|without|tag|category)[_-]|.*[_-](?:open|closed|enabled|disabled)$", re.I)
#: How surely a container is something else: by a part of a longer name, or by a name or element of its own.
PERHAPS, SURELY = 1, 2
_ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_QUOTED = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>])({_QUOTED}|[^>]*)>|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)({_QUOTED})>|</?[a-z][^>]*>",
    re.I | re.S,
)
#: The next tag that can end each hidden element: its closing tag or, outside raw text, another opening one.
_ENDS = {name: re.compile(rf"<(/{'' if name in RAW else '?'}){name}(?=[\s/>])[^>]*>", re.I) for name in HIDDEN.split("|")}

#: Blocks labelled by hand: words and link density of the block, of the one before and of the one
#: after, in an article (1) or not, in a marked container or not, and whether it is main text.
LABELLED = """
 12 0.00   1 1.00  80 0.00  1 0  1
 80 0.00  12 0.00  60 0.00  1 0  1
  1 0.00  60 0.00  45 0.00  1 0  1
  2 0.00  12 0.00  30 0.00  1 0  1
 25 0.30  40 0.00  33 0.10  1 0  1
  6 1.00  50 0.00  70 0.00  1 0  1
 33 0.05  25 0.30   9 0.10  1 0  1
  4 0.00   0 0.00   0 0.00  1 0  1
150 0.02   8 0.00   0 0.00  1 0  1
  7 0.00   1 1.00   7 0.00  1 0  1
  7 0.00   7 0.00   8 0.00  1 0  1
  2 0.00   4 1.00   1 1.00  1 0  1
  1 0.00   6 0.00   9 0.00  1 0  1
  3 0.30   5 0.00   2 1.00  1 0  1
  5 1.00   3 0.00   4 0.50  1 0  1
 10 0.10   1 1.00   3 1.00  1 0  1
  4 0.00  14 0.90  12 0.00  1 0  1
  1 1.00   0 0.00   1 1.00  0 1  0
  1 1.00   1 1.00   1 1.00  0 1  0
  5 0.00   1 1.00  12 0.00  0 1  0
 40 0.00   1 1.00  12 0.00  0 1  0
 18 0.00  80 0.00   0 0.00  0 1  0
 60 0.00  45 0.00  55 0.00  0 1  0
  9 0.10  33 0.05   0 0.00  0 1  0
 22 0.00  90 0.00  35 0.00  1 1  0
  3 0.30  60 0.00  22 0.00  1 1  0
 70 0.00  40 0.00  30 0.00  1 1  0
  1 0.00  30 0.00  28 0.00  1 1  0
 45 0.00  10 0.00  70 0.00  0 0  1
 70 0.02  45 0.00  38 0.00  0 0  1
 38 0.00  70 0.02   4 0.50  0 0  1
 24 0.10   7 0.00  52 0.00  0 0  1
110 0.00   2 1.00   3 1.00  0 0  1
  9 0.00   3 1.00  95 0.00  0 0  1
  7 0.00  60 0.00  66 0.00  0 0  1
  8 0.00  58 0.00  41 0.05  0 0  1
  3 1.00   2 1.00   9 0.00  0 0  0
  2 1.00   0 0.00   2 1.00  0 0  0
 14 0.90   3 1.00   3 1.00  0 0  0
 30 0.80  14 0.90   5 1.00  0 0  0
  4 0.50  38 0.00   3 1.00  0 0  0
  5 0.00   4 0.50   2 1.00  0 0  0
  3 0.00   2 1.00   2 1.00  0 0  0
  6 0.00   3 0.00   0 0.00  0 0  0
  7 0.00   1 1.00   7 0.00  0 0  0
  2 0.00   4 1.00   1 1.00  0 0  0
  1 0.00   6 0.00   9 0.00  0 0  0
  5 1.00   3 0.00   4 0.50  0 0  0
  3 0.30   5 0.00   2 1.00  0 0  0
 10 0.90   1 1.00   3 1.00  0 0  0
  4 0.00  14 0.90  12 0.00  0 0  0
  2 1.00  45 0.00   2 1.00  0 0  0
"""


@cache
def block_tree() -> Node:
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return fit_tree(table[:, :-1], table[:, -1], depth=6)


def _mark(name: str, attributes: str) -> int:
    """How surely an element's name, class, id or role marks it as something other than the article."""
    if name == "body":
        return 0
    names = [n for value in _ATTRIBUTES.findall(attributes) for n in value.strip("\"'").split() if not _STATE.match(n)]
    if (name in ASIDES and name != "form") or any(map(_MARK.fullmatch, names)):
        return SURELY
    return PERHAPS if name == "form" or any(map(_MARKED_PART.search, names)) else 0


def _marks_around(marks: list[list[int]]) -> list[int]:
    """The surest mark of each marked container and those around it."""
    around = [0]
    for parent, mark in marks[1:]:
        around.append(max(around[parent], mark))
    return around


def _unmark(marks: list[list[int]], at: int) -> None:
    """Ignore the mark of a container and of all around it."""
    while at and marks[at][1]:
        marks[at][1] = 0
        at = marks[at][0]


def _hidden_until(page: str, name: str, attributes: str, at: int) -> int:
    """Where the hidden element ends whose opening tag ends at ``at``; there itself if it is empty or never closed."""
    empty = attributes.endswith("/")
    if empty and name not in RAW:
        return at
    end = _ENDS[name].search(page, at)
    if end and end[1]:
        return end.end()
    return len(page) if name in RAW and not empty else at


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text, words, linked words, in an article, in a marked container: for every block in order.

    Marks around the main element are ignored, and so are uncertain ones around the longest article
    if it has more words than all unmarked text: such containers hold the page, not an extra.
    """
    blocks: list[tuple[str, int, int, int, int]] = []
    texts: list[str] = []
    opened: list[tuple[str, int, int]] = []
    # Container around and mark of each marked container, words and container of each article; number 0 is none.
    marks, articles = [[0, 0]], [[0, 0]]
    linked, link, article, marked = 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        words = "".join(texts).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), article, marked))
            if article:
                articles[article][0] += len(words)
        texts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            texts.append(html.unescape(raw))
            if link:
                linked += len(texts[-1].split())

    at = 0
    while tag := _TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        if tag[1]:
            at = _hidden_until(page, tag[1].lower(), tag[2], at)
            continue
        name = (tag[4] or "").lower()
        if name in INLINE:
            if name == "a":
                link = not tag[3]
            elif name == "br":
                texts.append(" ")
            continue
        if not name:
            continue
        close()
        link = False
        if name not in CONTAINERS:
            continue
        if tag[3]:
            places = [i for i, frame in enumerate(opened) if frame[0] == name]
            if places:
                _, article, marked = opened[places[-1]]
                del opened[places[-1] :]
        elif not tag[5].endswith("/"):
            opened.append((name, article, marked))
            if mark := _mark(name, tag[5]):
                marks.append([marked, mark])
                marked = len(marks) - 1
            if name in ARTICLES:
                articles.append([0, marked])
                article = len(articles) - 1
            if name == "main":
                _unmark(marks, marked)
    add(page[at:])
    close()
    around = _marks_around(marks)
    size, container = max(articles, key=lambda a: a[0])
    if around[container] == PERHAPS and size > sum(block[1] for block in blocks if not around[block[4]]):
        _unmark(marks, container)
        around = _marks_around(marks)
    return [(text, words, links, article > 0, around[marked] > 0) for text, words, links, article, marked in blocks]


def _features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    own = np.array([(words, linked / words) for _, words, linked, _, _ in blocks])
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(article, marked) for *_, article, marked in blocks], float)
    return np.hstack([own, around[:-2], around[2:], place])


def main_text(page: str | None) -> str:
    """The page's main text, one block a line."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    keep = predict(block_tree(), _features(blocks)) >= 0.5
    return "\n".join(block[0] for block, kept in zip(blocks, keep) if kept)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined in page order by a newline.  A null or empty page, and one without main text, has an
    empty text.  Repeated rows are all returned; other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")

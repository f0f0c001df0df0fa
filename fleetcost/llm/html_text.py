"""The main text of web pages.

A page is cut into flat text blocks at every tag that isn't inline.  A decision tree
tells the article's blocks from the rest by the number of words and the link density of a block
and of its neighbours, and by where it stands: in an article or main element, or in
a part whose element or class names a menu, advert, comment or the like.  Article elements
count only if they hold most of the plain text, as comments and teasers are often marked
up as articles too.  The tree is grown from the small labelled table below.

Null and empty pages have the empty text.  Unclosed elements end with the
element around them.  Repeated rows get equal texts.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetcost.llm.common import text_slices

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
MAIN = {"article", "main"}
SIDE = {"nav", "aside", "footer", "form", "dialog", "menu"}
HIDDEN = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"
# Words of class, id and role values that name a part beside the article.
SIDE_NAMES = set("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie "
                 "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notification "
                 "popup promo promoted related replies respond share sharing sidebar signup social sponsor sponsored "
                 "subscribe toolbar widget".split())
# Whole names that tell an article element with a comment or a teaser from the page's own.
SIDE_ARTICLES = {"comment", "comment-body", "promo", "related", "reply", "teaser"}
EMPTY = set("area base br col embed hr img input link meta param source track".split())

TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
    r"""<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Blocks with a label each: words and link density of the block, of the one before and of the one after;
# place (1 in the article element, -1 outside the page's one, 0 if none holds its text); part beside the text; label.
LABELLED = [
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 1, 0), (1, 1.0, 1, 1.0, 12, 0.0, -1, 1, 0), (9, 0.0, 1, 1.0, 8, 0.0, -1, 1, 0),
    (14, 0.0, 90, 0.0, 0, 0.0, -1, 1, 0), (60, 0.0, 80, 0.0, 40, 0.0, 1, 1, 0), (25, 0.2, 70, 0.0, 30, 0.1, 1, 1, 0),
    (5, 0.0, 45, 0.0, 20, 0.0, 1, 1, 0), (40, 0.0, 3, 1.0, 50, 0.0, 0, 1, 0), (80, 0.1, 60, 0.0, 0, 0.0, 0, 1, 0),
    (8, 0.0, 9, 0.0, 60, 0.0, 1, 0, 1), (1, 0.0, 60, 0.0, 70, 0.0, 1, 0, 1), (2, 0.0, 1, 0.0, 1, 0.0, 1, 0, 1),
    (120, 0.0, 8, 0.0, 35, 0.0, 1, 0, 1), (30, 0.1, 120, 0.0, 9, 0.0, 1, 0, 1), (3, 1.0, 50, 0.0, 40, 0.0, 1, 0, 1),
    (45, 0.4, 30, 0.1, 0, 0.0, 1, 0, 1), (6, 0.5, 20, 0.0, 25, 0.0, 1, 0, 1),
    (12, 0.0, 2, 1.0, 9, 0.0, -1, 0, 0), (3, 1.0, 4, 1.0, 3, 1.0, -1, 0, 0), (30, 0.0, 60, 0.0, 5, 0.0, -1, 0, 0),
    (7, 0.0, 80, 0.0, 0, 0.0, -1, 0, 0), (50, 0.3, 2, 1.0, 8, 0.0, -1, 0, 0), (1, 0.0, 1, 1.0, 1, 0.0, -1, 0, 0),
    (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 4, 0.9, 0, 0, 0), (15, 0.9, 3, 1.0, 70, 0.0, 0, 0, 0),
    (25, 0.8, 60, 0.0, 2, 1.0, 0, 0, 0), (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (5, 0.0, 2, 1.0, 6, 0.0, 0, 0, 0),
    (7, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0), (4, 0.0, 40, 0.0, 0, 0.0, 0, 0, 0), (40, 0.0, 3, 0.0, 60, 0.0, 0, 0, 1),
    (65, 0.1, 40, 0.0, 30, 0.0, 0, 0, 1), (22, 0.0, 50, 0.0, 3, 1.0, 0, 0, 1), (90, 0.2, 2, 1.0, 3, 1.0, 0, 0, 1),
    (6, 0.0, 45, 0.0, 50, 0.0, 0, 0, 1), (8, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1), (3, 0.0, 30, 0.0, 40, 0.0, 0, 0, 1),
    (18, 0.1, 25, 0.0, 20, 0.0, 0, 0, 1),
    (110, 0.0, 70, 0.0, 90, 0.0, -1, 0, 1), (75, 0.1, 120, 0.0, 60, 0.0, -1, 0, 1), (45, 0.0, 65, 0.0, 100, 0.0, -1, 0, 1),
    (85, 0.0, 3, 1.0, 4, 1.0, -1, 0, 0), (70, 0.1, 90, 0.0, 2, 1.0, -1, 0, 0), (60, 0.0, 2, 0.0, 50, 0.0, -1, 0, 0),
    (30, 0.0, 55, 0.0, 2, 1.0, 0, 0, 1), (28, 0.1, 40, 0.0, 0, 0.0, 0, 0, 1), (33, 0.0, 60, 0.0, 25, 0.0, 0, 0, 1),
    (2, 0.0, 30, 0.0, 1, 0.0, 1, 1, 0), (90, 0.0, 60, 0.0, 80, 0.0, 0, 1, 0), (35, 0.0, 40, 0.0, 50, 0.0, 1, 1, 0),
    (50, 0.1, 45, 0.0, 70, 0.0, -1, 1, 0), (20, 0.0, 30, 0.1, 25, 0.0, 0, 1, 0), (70, 0.0, 80, 0.0, 60, 0.1, 1, 1, 0),
    (60, 0.0, 2, 0.0, 50, 0.0, 1, 0, 1), (90, 0.0, 5, 0.0, 40, 0.0, 1, 0, 1), (20, 0.0, 3, 0.0, 30, 0.0, 1, 0, 1),
    (35, 0.0, 1, 0.0, 60, 0.0, 1, 0, 1), (15, 0.0, 60, 0.0, 2, 1.0, 1, 0, 1), (4, 0.0, 40, 0.0, 0, 0.0, 1, 0, 1),
    (30, 0.0, 3, 0.0, 45, 0.0, 0, 0, 1), (75, 0.0, 4, 0.0, 80, 0.0, 0, 0, 1), (55, 0.0, 2, 1.0, 35, 0.0, 0, 0, 1),
    (20, 0.0, 2, 1.0, 45, 0.0, -1, 0, 0), (10, 0.0, 4, 0.0, 70, 0.0, -1, 0, 0), (40, 0.0, 1, 1.0, 20, 0.0, -1, 0, 0),
    # Lists of links in the article's own element: only their neighbours tell them from a linked line of the text.
    (3, 1.0, 4, 1.0, 5, 1.0, 1, 0, 0), (6, 1.0, 3, 1.0, 2, 1.0, 1, 0, 0), (8, 1.0, 7, 1.0, 9, 1.0, 1, 0, 0), (4, 1.0, 6, 1.0, 3, 1.0, 1, 0, 0),
    (5, 1.0, 40, 0.0, 4, 1.0, 1, 0, 0), (3, 1.0, 70, 0.0, 6, 1.0, 1, 0, 0), (7, 1.0, 2, 0.0, 5, 1.0, 1, 0, 0),
    (6, 1.0, 5, 1.0, 0, 0.0, 1, 0, 0), (4, 1.0, 8, 1.0, 50, 0.0, 1, 0, 0), (9, 1.0, 3, 1.0, 35, 0.0, 1, 0, 0),
    (7, 1.0, 60, 0.0, 45, 0.0, 1, 0, 1), (12, 1.0, 35, 0.0, 80, 0.0, 1, 0, 1), (5, 1.0, 70, 0.1, 0, 0.0, 1, 0, 1),
    (40, 0.1, 3, 1.0, 5, 1.0, 1, 0, 1), (60, 0.0, 6, 1.0, 4, 1.0, 1, 0, 1), (30, 0.2, 5, 1.0, 0, 0.0, 1, 0, 1), (9, 0.0, 4, 1.0, 6, 1.0, 1, 0, 1),
    (3, 0.0, 4, 0.0, 7, 0.0, 1, 0, 1), (5, 0.0, 2, 1.0, 3, 0.0, 1, 0, 1), (2, 0.0, 6, 0.0, 50, 0.0, 1, 0, 1), (4, 0.0, 5, 1.0, 4, 1.0, 1, 0, 1),
    (45, 0.0, 60, 0.0, 4, 1.0, 1, 0, 1), (50, 0.0, 4, 1.0, 6, 0.0, 1, 0, 1), (3, 0.0, 1, 0.0, 2, 1.0, 1, 0, 1), (1, 0.0, 3, 0.0, 2, 0.0, 1, 0, 1),
    (8, 1.0, 5, 0.0, 40, 0.0, 1, 0, 1), (6, 1.0, 12, 0.0, 30, 0.0, 1, 0, 1), (10, 1.0, 2, 0.0, 20, 0.0, 1, 0, 1), (4, 1.0, 18, 0.1, 60, 0.0, 1, 0, 1),
    (8, 0.0, 60, 0.0, 40, 0.0, 1, 1, 0), (15, 0.0, 20, 0.0, 90, 0.0, 0, 1, 0), (100, 0.0, 90, 0.0, 30, 0.0, -1, 1, 0),
]


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree, ``(feature, limit, tree up to it, tree above it)`` or a label, by least Gini impurity."""
    if len(set(labels.tolist())) == 1:
        return int(labels[0])
    best = None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, f] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, float(limit), low)
    if best is None:
        return int(labels.mean() >= 0.5)
    _, f, limit, low = best
    return f, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@functools.cache
def tree() -> tuple | int:
    table = np.array(LABELLED, float)
    return grow(table[:, :-1], table[:, -1])


def blocks(page: str) -> list[tuple[str, int, float, int, bool]]:
    """The text blocks of a page: text, words, link density, whether in an article element, and whether in a side part."""
    out, parts, open_tags = [], [], []  # of open_tags: name, in main, in side
    words = linked = links = 0

    def flush() -> None:
        nonlocal words, linked
        text = " ".join("".join(parts).split())
        if text:
            _, main, side = open_tags[-1] if open_tags else ("", False, False)
            out.append((text, words, linked / max(1, words), main, side))
        parts.clear()
        words = linked = 0

    def add(raw: str) -> None:
        nonlocal words, linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            n = len(text.split())
            words += n
            linked += n if links else 0

    at = 0
    for m in TAG.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if m[2] else 1
        if name in INLINE:
            continue
        flush()
        if name in EMPTY or name == "p":
            continue
        if m[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
            links = 0
            continue
        _, main, side = open_tags[-1] if open_tags else ("", False, False)
        if name not in ("html", "body"):
            main = main or name in MAIN
            names, cut = (SIDE_ARTICLES, r"\s+") if name in MAIN else (SIDE_NAMES, r"[\s_-]+")
            side = side or name in SIDE or name == "header" and not main or bool(m[4]) and any(
                not names.isdisjoint(re.split(cut, (a or b or c).lower())) for a, b, c in NAMES.findall(m[4]))
        open_tags.append((name, main, side))
    add(page[at:])
    flush()
    return out


def main_text(page: str) -> str:
    """The blocks that the tree takes for the article's, joined by a space."""
    found = blocks(page)
    plain = {main: sum(words * (1 - density) for _, words, density, where, side in found if where == main and not side) for main in (True, False)}
    has_main = any(b[3] and not b[4] for b in found) and plain[True] >= plain[False]
    kept = []
    none = ("", 0, 0.0, False, False)
    for before, own, after in zip([none, *found], found, [*found[1:], none]):
        place = (1 if own[3] else -1) if has_main else 0
        values = (own[1], own[2], before[1], before[2], after[1], after[2], place, own[4])
        node = tree()
        while isinstance(node, tuple):
            node = node[2] if values[node[0]] <= node[1] else node[3]
        if node:
            kept.append(own[0])
    return " ".join(kept)


def extract(pages: DataFrame, page: str = "html", name: str = "text") -> DataFrame:
    """``pages`` without the markup, with each page's main text; a column of that name is replaced."""
    kept = [f for f in pages.schema if f.name.lower() not in {page.lower(), name.lower()}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, page):
            texts = pa.array([main_text(t or "") for t in batch.column(page).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), texts], names=[*(f.name for f in kept), name])

    return pages.select(*(f"`{f.name}`" for f in kept), page).mapInArrow(run, T.StructType([*kept, T.StructField(name, T.StringType())]))

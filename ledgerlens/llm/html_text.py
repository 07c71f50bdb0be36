"""Main text of web pages from shallow features of their text blocks.

A page is read as a flat list of text blocks.  Menus, notices and adverts give
themselves away by few words, many links, their neighbours and the elements
around them.  A decision tree, grown from a small table of labelled blocks,
tells the article's blocks from the rest.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.llm.common import map_batches, read_table, texts_of

# Elements that do not end a block of text; a br is white space within it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template title textarea select option iframe svg object "
                   "canvas math audio video xmp".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements around what is not the article; a header counts outside an article only.
ASIDE = frozenset("nav footer aside form button menu dialog header".split())
MAIN = frozenset(["article", "main"])
# Words of class, id or role that name such parts.
NAMED_ASIDE = frozenset(
    "ad ads adv advert advertisement advertising sponsor sponsored promo banner menu nav navbar navigation "
    "sidebar footer header masthead breadcrumb breadcrumbs cookie cookies consent gdpr notice alert popup modal "
    "comment comments reply replies disqus respond share sharing social related recommended newsletter "
    "subscribe signup login search toolbar pagination pager complementary contentinfo".split())
# Those that hold also for an article element inside: adverts, notices and comments.
FIRM_NAMES = frozenset(
    "ad ads adv advert advertisement advertising sponsor sponsored cookie cookies consent gdpr popup modal "
    "comment comments reply replies disqus respond".split())
# Those that hold other articles' teasers.
TEASER_NAMES = frozenset("related recommended".split())
# Those that hold also for a few words within a paragraph.
ADVERT_NAMES = frozenset("ad ads adv advert advertisement advertising sponsor sponsored promo".split())
FIRM_ELEMENTS = frozenset("nav footer aside menu button".split())
# Names of a page's layout or state or of an article's parts: "has-sidebar",
# "comments-open", "entry-header".
_layout = re.compile(r"(?:has|with|no|without)-[a-z-]*|[a-z-]*-(?:open|closed|free|enabled|disabled)|(?:entry|post|article|page|content|section)-+header[a-z_-]*"
                     r"|(?:content-sidebar|sidebar-content)[a-z_-]*")
# A marked element with at least this share of a page's words, and at least this
# many, holds the page itself if nothing else is left of it.
WRAPPER_SHARE, WRAPPER_WORDS = 0.6, 50
# How firmly text is marked as not the article's.
LAYOUT, TEASER, FIRM = 1, 2, 3

# A comment, a declaration, or a tag with its attributes; quotes count after "="
# only, and what is never closed runs to the end of the page.
_markup = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)"
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)", re.S)
_naming = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_hidden = re.compile(r"(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.I)


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    in_main: bool
    in_aside: bool
    marked_by: int  # number of the outermost marked element around it, or 0


def _named_mark(attributes: str) -> int | None:
    """How firmly class, id and role name something else than the article.

    0 stands for names of the article's own parts, None for none of either.
    """
    mark = None
    for value in _naming.findall(attributes):
        for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value.strip("\"'")).lower().split():
            if _layout.fullmatch(name):
                mark = mark or 0
                continue
            words = NAMED_ASIDE.intersection(re.split(r"[^a-z]+", name))
            if words:
                mark = max(mark or 0, FIRM if words & FIRM_NAMES else TEASER if words & TEASER_NAMES else LAYOUT)
    return mark


def _inside(name: str, attributes: str, in_main: bool, mark: int) -> tuple[bool, int]:
    """Whether the content of an element is in the article, and its mark."""
    if attributes and _hidden.search(attributes):
        return in_main or name in MAIN, FIRM
    if name in MAIN:
        # An article has its own say in a part that only the layout names; among
        # teasers its words and links decide.
        if mark == LAYOUT or mark == TEASER and not in_main:
            return mark == LAYOUT, 0
        return True, mark
    named = _named_mark(attributes) if attributes and name not in ("body", "html") else None
    if name in ASIDE and not (name == "header" and (in_main or named == 0)):
        mark = max(mark, FIRM if name in FIRM_ELEMENTS else LAYOUT)
    return in_main, max(mark, named or 0)


def _is_advert(attributes: str) -> bool:
    """Whether an element within a paragraph is hidden or names itself an advert."""
    return bool(_hidden.search(attributes)) or any(
        ADVERT_NAMES.intersection(value.strip("\"'").lower().split()) for value in _naming.findall(attributes))


def text_blocks(page: str, wrapper: int = 0) -> list[Block]:
    """The page's text blocks in order, white space in each turned into one space.

    The names of element number ``wrapper`` do not count.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    linked = links = elements = 0
    paragraph = 0  # mark of the open paragraph
    muted = ""  # open advert within a paragraph
    stack: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]  # element, in main, mark, marked by
    opened: Counter[str] = Counter()

    def close_block():
        nonlocal parts, linked, paragraph, muted
        if parts and (text := " ".join("".join(parts).split())):
            _, in_main, mark, marked_by = stack[-1]
            blocks.append(Block(text, text.count(" ") + 1, linked, in_main, max(mark, paragraph) > 0, marked_by))
        parts, linked, paragraph, muted = [], 0, 0, ""

    def add(raw: str):
        nonlocal linked
        if raw and not muted:
            parts.append(text := html.unescape(raw) if "&" in raw else raw)
            if links:
                linked += len(text.split())

    position, size = 0, len(page)
    while position < size:
        found = _markup.search(page, position)
        if found is None:
            add(page[position:])
            break
        add(page[position:found.start()])
        position = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name in HIDDEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, position)
                position = end.end() if end else size if name in ("script", "style") else position
            continue
        if name == "a":
            links = 0 if closing else 1
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            if closing and name == muted:
                muted = ""
            elif attributes and not closing and not muted and name not in VOID and _is_advert(attributes):
                muted = name
            continue
        close_block()
        if name == "p" and attributes and not closing:
            paragraph = _inside(name, attributes, False, 0)[1]
        if name in VOID or name == "p":
            continue
        if closing:
            while opened[name]:  # a stray end tag closes nothing
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
        else:
            links, elements = 0, elements + 1
            in_main, mark = _inside(name, attributes, *stack[-1][1:3]) if elements != wrapper else stack[-1][1:3]
            stack.append((name, in_main, mark, (stack[-1][3] or elements) if mark else 0))
            opened[name] += 1
    close_block()
    return blocks


# Features of a block: whether it is in the article's element, whether in a
# part named as something else, then words and share of linked words of the
# block, the one before and the one after; last, 1 for main text.
LABELLED_BLOCKS = np.array([
    # Inside an article element, any length counts.
    (1, 0, 9, 0.0, 12, 0.0, 80, 0.0, 1), (1, 0, 80, 0.0, 9, 0.0, 60, 0.1, 1), (1, 0, 1, 0.0, 70, 0.0, 90, 0.0, 1),
    (1, 0, 2, 0.0, 9, 0.0, 8, 0.0, 1), (1, 0, 30, 0.3, 60, 0.0, 9, 0.0, 1), (1, 0, 5, 1.0, 40, 0.0, 50, 0.0, 1),
    (1, 0, 400, 0.0, 1, 1.0, 9, 0.0, 1), (1, 0, 12, 0.0, 0, 0.0, 0, 0.0, 1), (1, 0, 3, 0.0, 2, 1.0, 2, 0.0, 1),
    (1, 0, 30, 0.0, 2, 0.0, 2, 0.0, 1), (1, 0, 100, 0.0, 1, 0.0, 1, 0.0, 1), (1, 0, 4, 0.0, 4, 0.0, 2, 0.0, 1),
    (1, 0, 3, 0.0, 60, 0.0, 3, 1.0, 1), (1, 0, 8, 0.0, 30, 0.0, 5, 0.6, 1), (1, 0, 2, 0.0, 5, 1.0, 2, 1.0, 1),
    (1, 0, 6, 0.0, 4, 1.0, 90, 0.4, 1), (1, 0, 9, 0.5, 6, 1.0, 4, 1.0, 1), (1, 0, 4, 0.6, 3, 0.0, 30, 0.0, 1),
    (1, 0, 50, 0.0, 5, 1.0, 0, 0.0, 1), (1, 0, 7, 0.0, 3, 0.5, 1, 0.0, 1), (1, 0, 2, 0.0, 8, 0.0, 0, 0.0, 1),
    # Adverts, share bars and comments inside it do not.
    (1, 1, 12, 0.0, 80, 0.0, 70, 0.0, 0), (1, 1, 3, 1.0, 90, 0.0, 2, 1.0, 0), (1, 1, 60, 0.0, 40, 0.0, 55, 0.0, 0),
    (1, 1, 1, 0.0, 30, 0.0, 30, 0.0, 0), (1, 1, 25, 0.2, 9, 0.0, 0, 0.0, 0), (1, 1, 150, 0.0, 9, 0.0, 80, 0.0, 0),
    # Menus, footers, adverts and notices outside.
    (0, 1, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 1, 2, 1.0, 0, 0.0, 2, 1.0, 0), (0, 1, 14, 0.0, 1, 1.0, 9, 0.0, 0),
    (0, 1, 12, 0.1, 90, 0.0, 0, 0.0, 0), (0, 1, 70, 0.0, 12, 0.0, 10, 0.0, 0), (0, 1, 120, 0.0, 80, 0.0, 90, 0.0, 0),
    (0, 1, 35, 0.2, 5, 0.0, 300, 0.0, 0), (0, 1, 8, 0.0, 200, 0.0, 0, 0.0, 0), (0, 1, 40, 0.0, 2, 1.0, 2, 1.0, 0),
    # Pages without such elements: long runs of unlinked words, and what stands between them.
    (0, 0, 60, 0.0, 8, 0.0, 75, 0.0, 1), (0, 0, 120, 0.05, 60, 0.0, 40, 0.0, 1), (0, 0, 25, 0.0, 90, 0.0, 50, 0.0, 1),
    (0, 0, 6, 0.0, 80, 0.0, 70, 0.0, 1), (0, 0, 300, 0.0, 2, 1.0, 3, 1.0, 1), (0, 0, 8, 0.0, 3, 1.0, 90, 0.0, 1),
    (0, 0, 45, 0.1, 70, 0.0, 6, 0.0, 1), (0, 0, 18, 0.0, 60, 0.0, 3, 1.0, 1), (0, 0, 22, 0.0, 0, 0.0, 0, 0.0, 1),
    # Titles above long texts.
    (0, 0, 2, 0.0, 0, 0.0, 60, 0.0, 1), (0, 0, 4, 0.0, 2, 1.0, 80, 0.0, 1), (0, 0, 7, 0.0, 1, 1.0, 45, 0.1, 1),
    (0, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 0, 3, 1.0, 2, 1.0, 60, 0.0, 0), (0, 0, 4, 0.0, 3, 1.0, 2, 1.0, 0),
    (0, 0, 30, 0.9, 50, 0.0, 4, 1.0, 0), (0, 0, 5, 0.6, 70, 0.0, 2, 1.0, 0), (0, 0, 7, 0.0, 4, 1.0, 0, 0.0, 0),
    (0, 0, 50, 0.8, 3, 1.0, 4, 1.0, 0), (0, 0, 3, 0.0, 4, 1.0, 2, 0.5, 0), (0, 0, 2, 1.0, 90, 0.0, 80, 0.0, 0),
    # Short paragraphs, list items and table cells among each other.
    (0, 0, 5, 0.0, 60, 0.0, 2, 0.0, 1), (0, 0, 2, 0.0, 5, 0.0, 2, 0.0, 1), (0, 0, 1, 0.0, 2, 0.0, 1, 0.0, 1),
    (0, 0, 2, 0.0, 2, 0.0, 60, 0.0, 1), (0, 0, 3, 0.0, 70, 0.0, 1, 0.0, 1), (0, 0, 1, 0.0, 1, 0.0, 2, 0.0, 1),
    (0, 0, 2, 0.0, 1, 0.0, 0, 0.0, 1), (0, 0, 4, 0.0, 60, 0.0, 0, 0.0, 1), (0, 0, 2, 0.0, 30, 0.0, 1, 1.0, 1),
    (0, 0, 40, 0.0, 1, 1.0, 1, 0.0, 1), (0, 0, 60, 0.0, 2, 1.0, 3, 0.0, 1), (0, 0, 40, 0.0, 1, 0.0, 1, 1.0, 1),
])


class Split(NamedTuple):
    feature: int
    limit: float
    below: "Split | bool"
    above: "Split | bool"


def grow_tree(rows: np.ndarray, depth: int = 6) -> Split | bool:
    """A decision tree by Gini impurity; the last column is the class."""
    label = rows[:, -1]
    if depth == 0 or len(set(label)) < 2:
        return bool(label.mean() >= 0.5)
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < limit
            cost = impurity(label[below]) + impurity(label[~below])
            if best is None or cost < best[0] - 1e-12:
                best = cost, feature, float(limit), below
    if best is None:
        return bool(label.mean() >= 0.5)
    _, feature, limit, below = best
    return Split(feature, limit, grow_tree(rows[below], depth - 1), grow_tree(rows[~below], depth - 1))


@functools.cache
def block_tree() -> Split | bool:
    return grow_tree(LABELLED_BLOCKS)


def _main_blocks(blocks: list[Block]) -> list[str]:
    sizes = [(0, 0.0), *((b.words, b.linked / b.words) for b in blocks), (0, 0.0)]
    kept = []
    for i, block in enumerate(blocks):
        features = (block.in_main, block.in_aside, *sizes[i + 1], *sizes[i], *sizes[i + 2])
        node = block_tree()
        while isinstance(node, Split):
            node = node.below if features[node.feature] < node.limit else node.above
        if node:
            kept.append(block.text)
    return kept


def main_text(page: str | None) -> str:
    """The page's main blocks, one a line; empty where there are none."""
    blocks = text_blocks(page or "")
    kept = _main_blocks(blocks)
    if not kept and blocks:
        # Everything may lie in one element that is named after a part or is a form.
        words: Counter[int] = Counter()
        for block in blocks:
            words[block.marked_by] += block.words - block.linked
        wrapper, most = words.most_common(1)[0]
        if wrapper and most >= max(WRAPPER_WORDS, WRAPPER_SHARE * words.total()):
            kept = _main_blocks(text_blocks(page, wrapper))
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds text and n_chars (its code points) to pages with an ``html`` column.

    Null and empty pages, and pages without main text, give an empty text.
    Earlier columns of these two names are replaced; html is dropped.
    """
    pages = pages.drop("text", "n_chars")
    kept = [c for c in pages.columns if c != "html"]

    def extract(batch):
        texts = [main_text(page) for page in texts_of(batch, "html")]
        return {**{c: batch.column(c) for c in kept}, "text": texts, "n_chars": list(map(len, texts))}

    return map_batches(pages, extract, T.StructType([
        *(pages.schema[c] for c in kept), T.StructField("text", T.StringType()),
        T.StructField("n_chars", T.LongType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))

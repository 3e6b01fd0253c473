"""Text blocks of a web page, and a decision tree that tells its article from the rest."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|select|svg|iframe|button)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_NEVER_CLOSED = frozenset("area base br col embed hr img input link meta source track wbr".split())
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split())
_ASIDE_TAGS = frozenset("nav aside footer form menu dialog noscript template select svg iframe button".split())
_MAIN_TAGS = frozenset("article main".split())
_WHOLE_TAGS = _MAIN_TAGS | {"html", "body"}  # their names tell what else the page has, as in "has-sidebar"
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!has-)(?<!with-)(?:(ads?|advert\w*|comments?|consent|cookies?|disqus|gdpr|replies|respond|sponsor\w*)"
    r"|(banner|modal|share|sharing|social|toolbar|widget)"
    r"|breadcrumbs?|footer|login|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|sidebar|signup|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
_NOTE = re.compile(r"(?:posted|published|written|filed|tagged|share|follow|copyright|\(c\)|©)(?!\w)|.*\ball rights reserved\b", re.IGNORECASE)

SURE, USUAL, WEAK = range(3)  # how much an element's tag or names say against its text
LONG = 50  # words of running text that an article has, and a menu or notice hardly ever


@dataclass
class Block:
    text: str
    words: int
    linked: float  # share of its words that are link text
    prose: bool  # in a heading, paragraph, list or table
    note: bool  # begins like a byline or a legal line
    mark: int  # the innermost element around it that may be a menu, footer, form or the like; -1 for none
    main: bool  # in an element for the article
    aside: bool = False


def text_blocks(page: str) -> list[Block]:
    """The non-empty runs of text between block-level tags, in page order."""
    blocks: list[Block] = []
    marks: list[tuple[int, int]] = []  # for each marked element: the one around it, and how sure
    stack: list[tuple[str, int, bool]] = []  # open elements: name, mark, main
    texts: list[str] = []
    links: list[str] = []
    in_link, prose, at = False, False, 0

    def end() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            mark, main = stack[-1][1:] if stack else (-1, False)
            words = len(text.split())
            linked = min(1.0, len(html.unescape(" ".join(links)).split()) / words)
            blocks.append(Block(text, words, linked, prose, bool(_NOTE.match(text[:200])), mark, main))
        texts.clear()
        links.clear()

    for found in _MARKUP.finditer(page):
        texts.append(page[at : found.start()])
        if in_link:
            links.append(page[at : found.start()])
        at = found.end()
        closing, name, attributes = found.group(3), (found.group(4) or "").lower(), found.group(5)
        if not name:
            continue
        if name == "br":
            texts.append(" ")
        if name == "a":
            in_link = not closing
        if name not in _INLINE:
            end()
            prose = not closing and name in _PROSE_TAGS
        if closing:
            if name not in ("p", "li") or stack and stack[-1][0] == name:
                k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
                if k is not None:
                    del stack[k:]
        elif name not in _INLINE and name not in _NEVER_CLOSED:
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()  # a new one ends the last
            above = stack[-1] if stack else ("", -1, False)
            names = " ".join("".join(g) for g in _NAMED.findall(attributes)) if attributes and name not in _WHOLE_TAGS else ""
            named = _ASIDE_NAMES.search(names) if names else None
            mark = above[1]
            if named or name in _ASIDE_TAGS or name == "header" and not above[2]:
                sure = USUAL if not named else SURE if named.group(1) else WEAK if named.group(2) and name not in _ASIDE_TAGS else USUAL
                marks.append((mark, sure))
                mark = len(marks) - 1
            if name not in ("p", "li") or mark != above[1]:
                stack.append((name, mark, above[2] or name in _MAIN_TAGS))
    texts.append(page[at:])
    end()
    _set_aside(blocks, marks)
    return blocks


def _set_aside(blocks: list[Block], marks: list[tuple[int, int]]) -> None:
    """Decides which marked elements are beside the article, and tells their blocks.

    Sites wrap whole pages in a form, name any part a widget, or forget to close
    a menu. So a mark doesn't count on an element that holds the page's running text.
    """
    inside = [0.0] * len(marks)
    directly: list[list[Block]] = [[] for _ in marks]
    running = lambda among: sum(b.words * (1 - b.linked) for b in among)
    for b in blocks:
        if b.mark >= 0:
            directly[b.mark].append(b)
    for k in range(len(marks) - 1, -1, -1):
        inside[k] += running(directly[k])
        if marks[k][0] >= 0:
            inside[marks[k][0]] += inside[k]
    free = [b for b in blocks if b.mark < 0]
    elsewhere, article = running(free), any(b.main for b in free)
    wrapper = [False] * len(marks)
    for k in sorted(range(len(marks)), key=lambda k: (-inside[k], k)):
        around, sure = marks[k]
        if inside[k] < LONG:
            break
        if around >= 0 and not wrapper[around]:
            continue
        if sure == WEAK or not article and elsewhere < (10 if sure == SURE else inside[k] / 10):
            wrapper[k] = True
            elsewhere += running(directly[k])
            article = article or any(b.main for b in directly[k])
    aside = []
    for k, (around, _) in enumerate(marks):
        aside.append(not wrapper[k] or around >= 0 and aside[around])
    for b in blocks:
        b.aside = b.mark >= 0 and aside[b.mark]

    # Articles far shorter than the text around them are teasers for other pages.
    free = [b for b in blocks if not b.aside]
    around = running(b for b in free if not b.main)
    if around >= 2 * LONG and around > 3 * running(b for b in free if b.main):
        for b in blocks:
            b.aside, b.main = b.aside or b.main, False


def measures(blocks: list[Block]) -> np.ndarray:
    """For each block: words and link density of itself, the one before and the one after; prose; note; and its place.

    The place is 1 in the article's element, -1 aside or outside that element, and 0 where the page has none.
    """
    own = np.array([[b.words, b.linked] for b in blocks], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    article = any(b.main and not b.aside for b in blocks)
    marks = np.array([[b.prose, b.note, -1 if b.aside else 2 * b.main - 1 if article else 0] for b in blocks], float).reshape(-1, 3)
    return np.hstack([own, np.vstack([none, own[:-1]])[: len(own)], np.vstack([own[1:], none])[: len(own)], marks])


# Blocks judged by hand. Words and link density of the block, the one before and the one after; in a heading, paragraph,
# list or table; like a byline or legal line; place; then whether the block is article text.
LABELLED = """
6 1.0  0 0.0  5 1.0  1 0 -1  0
1 1.0  1 1.0  1 1.0  1 0 -1  0
9 0.0  1 1.0  8 0.0  0 0 -1  0
12 0.1 30 0.0 0 0.0  0 1 -1  0
25 0.0 40 0.0 0 0.0  1 0 -1  0
4 0.5 25 0.0  6 0.0  1 0 -1  0
60 0.0 9 0.0 70 0.0  1 0 -1  0
45 0.0 5 1.0  6 0.0  1 0 -1  0
6 0.0 45 0.0 70 0.0  1 0 -1  0
70 0.0 6 0.0 80 0.0  1 0 -1  0
30 0.0 60 0.0 9 0.0  0 0 -1  0
80 0.0 0 0.0  0 0.0  1 0 -1  0
15 0.0 0 0.0  9 0.0  0 0 -1  0
40 0.0 8 0.0  0 0.0  1 0 -1  0
30 0.0 30 0.0 30 0.0 1 0 -1  0
1 0.0  5 0.0  2 0.0  0 0 -1  0
8 0.0  9 0.0 90 0.0  1 0  1  1
90 0.0 8 0.0 40 0.0  1 0  1  1
1 0.0 40 0.0 30 0.0  1 0  1  1
2 0.0 60 0.0 12 0.1  0 0  1  1
30 0.1 2 0.0  9 0.0  1 0  1  1
3 1.0 50 0.0 40 0.0  1 0  1  1
3 0.0  8 0.0 60 0.0  0 1  1  1
9 0.0 60 0.0  0 0.0  1 1  1  1
6 0.7  5 0.8  4 1.0  1 0  1  1
5 1.0  6 0.7  9 1.0  0 0  1  1
20 0.9 40 0.0 5 1.0  1 0  1  1
12 1.0 30 0.0 9 0.0  0 0  1  1
5 1.0  0 0.0  4 1.0  1 0  0  0
4 1.0  5 1.0  4 1.0  0 0  0  0
3 1.0  4 1.0  9 0.0  1 0  0  0
7 0.6 60 0.0  5 0.8  1 0  0  0
5 0.8  7 0.6  0 0.0  0 0  0  0
20 0.9 5 1.0  8 1.0  1 0  0  0
40 0.9 5 1.0 30 1.0  1 0  0  0
2 0.0 60 0.0  5 1.0  1 0  0  0
3 0.0  5 1.0  6 1.0  1 0  0  0
2 0.0  4 0.9  7 0.8  0 0  0  0
3 0.0  8 0.0 60 0.0  0 1  0  0
3 0.0  8 0.0 60 0.0  1 1  0  0
6 0.0 70 0.0  0 0.0  0 1  0  0
6 0.0 70 0.0  0 0.0  1 1  0  0
4 0.0 70 0.0  0 0.0  0 0  0  0
5 0.0 50 0.0  3 0.0  0 0  0  0
3 0.0  5 0.0  0 0.0  0 0  0  0
7 0.0 25 0.0  6 0.0  0 0  0  0
11 0.0 60 0.0 0 0.0  0 1  0  0
12 0.0 40 0.0 5 0.0  1 1  0  0
9 0.0  7 0.0 50 0.0  1 1  0  0
40 0.0 30 0.0 50 0.0 1 1  0  1
60 0.0 8 0.0 30 0.0  0 1  0  1
15 0.0 30 0.0 12 0.0 0 0  0  1
14 0.0 40 0.0 0 0.0  0 0  0  1
20 0.0 15 0.0 5 0.0  0 0  0  1
4 0.0 50 0.0 60 0.0  0 0  0  1
2 0.0 70 0.0 30 0.0  0 0  0  1
5 0.0  3 1.0 80 0.0  1 0  0  1
5 0.0  0 0.0  3 0.0  1 0  0  1
9 0.0  3 1.0 80 0.0  0 0  0  1
80 0.0 9 0.0 50 0.1  1 0  0  1
50 0.1 80 0.0 4 0.0  0 0  0  1
60 0.0 4 0.0  7 0.6  0 0  0  1
70 0.0 9 0.0  5 1.0  1 0  0  1
30 0.0 2 0.0  1 0.0  1 0  0  1
1 0.0 30 0.0 20 0.0  1 0  0  1
3 0.0 80 0.0  0 0.0  1 0  0  1
2 0.0 40 0.0  0 0.0  1 0  0  1
4 0.0 20 0.0  3 0.0  1 0  0  1
6 0.0  9 0.0  0 0.0  1 0  0  1
5 0.0 60 0.0  4 0.0  1 0  0  1
90 0.0 0 0.0  0 0.0  0 0  0  1
12 0.0 0 0.0 60 0.0  1 0  0  1
60 0.0 12 0.0 0 0.0  1 0  0  1
1 0.0  1 0.0  1 0.0  1 0  0  1
5 0.0  6 0.0  4 0.0  1 0  0  1
3 0.0  0 0.0  0 0.0  0 0  0  1
"""


@lru_cache(1)
def article_tree() -> tuple:
    """The tree grown on ``LABELLED``."""
    rows = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return _grown(rows[:, :-1], rows[:, -1] > 0)


def _grown(x: np.ndarray, y: np.ndarray) -> tuple:
    """A node (column, limit, node up to the limit, node above it), or a leaf (verdict,), split by Gini impurity."""
    if y.all() or not y.any():
        return (bool(y.all()),)
    best = (np.inf, 0, 0.0)
    for k in [8, 1, 7, 0, 5, 4, 2, 3, 6]:  # of equally good columns the first
        values = np.unique(x[:, k])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, k] <= limit
            cost = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if cost < best[0] - 1e-9:
                best = (cost, k, float(limit))
    if best[0] == np.inf:
        return (bool(y.mean() >= 0.5),)
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], _grown(x[low], y[low]), _grown(x[~low], y[~low])


def decide(node: tuple, x: np.ndarray) -> np.ndarray:
    if len(node) == 1:
        return np.full(len(x), node[0])
    low = x[:, node[0]] <= node[1]
    out = np.empty(len(x), bool)
    out[low], out[~low] = decide(node[2], x[low]), decide(node[3], x[~low])
    return out


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    blocks = text_blocks(page or "")
    keep = decide(article_tree(), measures(blocks)) if blocks else []
    return "\n".join(b.text for b, kept in zip(blocks, keep) if kept)

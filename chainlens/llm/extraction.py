"""Main text of web pages: flat text blocks, classified by a decision tree."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never text of the page; that of the first ones is no markup either.
RAW = frozenset("script style textarea title iframe noscript".split())
UNSEEN = RAW | frozenset("template svg select button canvas object".split())
#: Elements that end a block of text.
BREAKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Breaks that hold one block of text each, and elements without content.
LINES = frozenset("p li dd dt option h1 h2 h3 h4 h5 h6".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in classes, ids and roles, that tell what a part of a page is for.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog header fieldset".split())
MAIN_TAGS = frozenset("article main".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert author banner bar breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies"
    " copyright disclaimer disqus dialog footer form gdpr header login menu meta modal nav navbar navigation newsletter notice pager pagination popup privacy promo recommended related reply replies"
    " search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar widget widgets".split()
)
#: Side words that tell nothing on a line or on words inside one, such as a heading of class ``header``.
LOOSE_WORDS = frozenset("alert author banner byline copyright disclaimer form header login meta search skip social tags widget widgets".split())
MAIN_WORDS = frozenset("article articlebody body content entry main post story text".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_BREAK = re.compile(rf"</?(?:{'|'.join(sorted(BREAKS))})(?=[\s/>])", re.IGNORECASE)
_SAME = {tag: re.compile(rf"<(/{'' if tag in RAW else '?'}){tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE) for tag in UNSEEN}
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
_HAS = re.compile(r"\b(?:with|without|has|no)[-_][\w-]+")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """``part`` is 1 inside the article, -1 inside a menu, advert or the like, else 0."""

    text: str
    words: int
    links: float
    part: int
    heading: int


def _part(tag: str, attributes: str, outer: int) -> int:
    """What an element is for.

    Names of the page's body, and what a name has or lacks, as in ``with-sidebar``, tell
    nothing. A word for a side part outweighs one for the main part, as in ``article-footer``.
    """
    told, small = 0, tag not in BREAKS or tag in LINES
    for attribute, *value in _ATTRIBUTE.findall(attributes) if attributes and tag not in ("body", "html") else ():
        if attribute.lower() not in ("class", "id", "role"):
            continue
        for name in "".join(value).split():
            for word in map(str.lower, _NAME.findall(_HAS.sub("", name))):
                if word in ASIDE_WORDS and not (small and word in LOOSE_WORDS):
                    told = -1
                elif word in MAIN_WORDS and told >= 0 and not small:
                    told = 1
    if outer < 0 or told < 0 or tag in ASIDE_TAGS:
        return -1
    return 1 if told > 0 or tag in MAIN_TAGS else outer


def _end_of_unseen(html: str, tag: str, at: int, unended: set[str]) -> int:
    """Where the content of an unseen element ends that begins at ``at``: at its end tag, without one at the next block."""
    end = None if tag in unended else _SAME[tag].search(html, at)
    if end and end[1]:
        return end.end()
    if not end:
        unended.add(tag)
    block = _BREAK.search(html, at)
    return block.start() if block else len(html)


def blocks(html: str) -> list[Block]:
    """Text blocks in page order. White space inside a block is one space; character references are decoded.

    A self-closing tag has no content. A line ends where the next block begins, an element inside
    a line with that line. Words inside a line that belong to an advert or the like are a block of their own.
    """
    out: list[Block] = []
    open_: list[tuple[str, int]] = []
    text: list[str] = []
    unended: set[str] = set()
    linked, link, heading, at = 0, False, 0, 0

    def end() -> None:
        nonlocal linked
        words = unescape("".join(text)).split()
        if words:
            out.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), open_[-1][1] if open_ else 0, heading))
        text.clear()
        linked = 0

    def close(tag: str) -> None:
        if any(t == tag for t, _ in open_):
            while open_.pop()[0] != tag:
                pass

    while m := _TOKEN.search(html, at):
        if m.start() > at:
            piece = html[at : m.start()]
            text.append(piece)
            linked += len(piece.split()) if link else 0
        at = m.end()
        tag = (m[2] or "").lower()
        empty = tag in EMPTY or (m[3] or "").endswith("/")
        if tag in UNSEEN:
            text.append(" ")
            if not m[1] and not empty:
                at = _end_of_unseen(html, tag, at, unended)
            continue
        if tag == "a":
            link = not m[1] and not empty
        outer = open_[-1][1] if open_ else 0
        if tag not in BREAKS:
            if m[1] and open_ and open_[-1][0] == tag:
                end()
                open_.pop()
            elif m[3] and not m[1] and not empty and outer >= 0 and _part(tag, m[3], outer) < 0:
                end()
                open_.append((tag, -1))
            elif not m[1] and open_ and open_[-1][0] == tag:  # of two equal elements the inner one ends first
                open_.append((tag, outer))
            continue
        end()
        heading = int(len(tag) == 2 and tag[0] == "h" and tag != "hr" and not m[1])
        if m[1]:
            close(tag)
        elif not empty:
            lines = [i for i, (t, _) in enumerate(open_) if t in LINES]
            if lines and (open_[lines[-1]][0] == "p" or tag in LINES and all(t not in BREAKS or t in LINES for t, _ in open_[lines[-1] :])):
                del open_[lines[-1] :]
            open_.append((tag, _part(tag, m[3], open_[-1][1] if open_ else 0)))
    text.append(html[at:])
    end()
    return out


#: Labelled blocks, made up for this purpose: part, heading, words, link density, words
#: and link density of the block before, the same of the block after, and whether it is main text.
LABELLED = """
 1 1   6 0.0    0 0.0   40 0.0  1 |  1 0  45 0.0    6 0.0   60 0.0  1 |  1 0   1 0.0   45 0.0   30 0.0  1
 1 0   3 0.0    1 0.0    2 0.0  1 |  1 0  80 0.1   30 0.0    0 0.0  1 |  1 0  12 0.5   50 0.0   40 0.0  1
 1 0   2 0.0    0 0.0    0 0.0  1 |  1 0   9 0.0    8 1.0   10 0.0  1 |  1 0   4 1.0   60 0.0   55 0.0  1
 1 0   1 0.0    2 0.0    4 1.0  1 |  1 1   2 0.0   70 0.0   35 0.0  1 |  1 0 200 0.0   12 0.0    9 0.0  1
-1 0   1 1.0    1 1.0    1 1.0  0 | -1 0   2 1.0    0 0.0    1 1.0  0 | -1 0   9 0.0    1 1.0   50 0.0  0
-1 0  12 0.0   40 0.0    0 0.0  0 | -1 0  60 0.0   30 0.0   20 0.0  0 | -1 1   3 0.0    5 0.0   45 0.0  0
-1 0  25 0.2   80 0.0   25 0.0  0 | -1 0   1 0.0   90 0.0    3 1.0  0 | -1 0 120 0.0   60 0.0   90 0.0  0
-1 0   7 0.3    2 1.0    6 1.0  0 | -1 1   8 0.0    0 0.0    4 1.0  0 | -1 0  33 0.0    8 0.0    2 1.0  0
 0 0  40 0.0   35 0.0   60 0.0  1 |  0 0  90 0.1    5 0.0   70 0.0  1 |  0 0  25 0.0   45 0.0    2 1.0  1
 0 0   8 0.0   50 0.0   60 0.0  1 |  0 0   3 0.0   70 0.0   45 0.0  1 |  0 1   5 0.0    2 1.0   60 0.0  1
 0 0  16 0.0    6 0.0   40 0.0  1 |  0 0  30 0.2   25 0.0   20 0.0  1 |  0 1   7 0.0   55 0.0   50 0.0  1
 0 0  22 0.0    1 1.0   30 0.0  1 |  0 0  14 0.0   40 0.0   12 0.0  1 |  0 0  55 0.0    2 1.0    3 1.0  1
 0 0   2 1.0    2 1.0    3 1.0  0 |  0 0   1 1.0    0 0.0    1 1.0  0 |  0 0  20 0.9   12 1.0   15 0.8  0
 0 0   4 0.0    1 1.0    2 1.0  0 |  0 0   3 0.0    0 0.0    2 1.0  0 |  0 0   6 0.0    3 1.0    0 0.0  0
 0 0   5 0.6   50 0.0    4 1.0  0 |  0 0  12 0.7    9 0.6   40 0.0  0 |  0 0   2 0.0    4 0.0    3 0.0  0
 0 0  20 0.0    0 0.0    0 0.0  1 |  0 0   6 0.0    0 0.0    0 0.0  1 |  0 0  15 0.0    0 0.0   30 0.0  1
 0 1   2 0.0    2 1.0    3 1.0  0 |  0 0   7 0.4    3 0.5    2 1.0  0 |  0 0  40 0.8   60 0.0   30 0.0  0
"""

Tree = int | tuple[int, float, "Tree", "Tree"]


def _purity(labels: list[int]) -> float:
    """Twice the number of rows that a random label of the group would get wrong."""
    good = sum(labels)
    return 2 * good * (len(labels) - good) / len(labels) if labels else 0.0


def grow(rows: list[tuple[list[float], int]], depth: int = 6) -> Tree:
    """A binary decision tree: the split that leaves the purest halves, again in each half."""
    labels = [y for _, y in rows]
    best: tuple[float, int, float] | None = None
    for k in range(len(rows[0][0])):
        values = sorted({x[k] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            left = _purity([y for x, y in rows if x[k] <= cut]) + _purity([y for x, y in rows if x[k] > cut])
            if best is None or left < best[0] - 1e-9:
                best = (left, k, cut)
    if not depth or best is None or best[0] >= _purity(labels) - 1e-9:
        return int(2 * sum(labels) >= len(labels))
    _, k, cut = best
    return k, cut, grow([r for r in rows if r[0][k] <= cut], depth - 1), grow([r for r in rows if r[0][k] > cut], depth - 1)


def labelled_tree(table: str = LABELLED) -> Tree:
    numbers = [[float(v) for v in row.split()] for line in table.strip().splitlines() for row in line.split("|")]
    return grow([(n[:-1], int(n[-1])) for n in numbers])


def is_main(tree: Tree, row: list[float]) -> bool:
    while not isinstance(tree, int):
        k, cut, low, high = tree
        tree = low if row[k] <= cut else high
    return bool(tree)


def main_text(html: str, tree: Tree) -> str:
    """Blocks that the tree takes for main text, joined by a space."""
    found = blocks(html)
    edge = Block("", 0, 0.0, 0, 0)
    around = zip([edge, *found], found, [*found[1:], edge])
    return " ".join(b.text for a, b, c in around if is_main(tree, [b.part, b.heading, b.words, b.links, a.words, a.links, c.words, c.links]))


def extract(html: Column) -> Column:
    """The main text of a page; empty for null and for pages without any."""
    tree = labelled_tree()

    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, tree) if isinstance(p, str) else "" for p in pages], dtype="object")

    return F.pandas_udf(of, "string")(html)

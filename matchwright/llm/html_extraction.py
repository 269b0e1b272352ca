"""Main text of web pages by tag-path ratios.

Every piece of text in a page hangs on a path of tags from the root. Pieces of
one path play one part in the page, so the path is what gets scored: by the
length of its text and by its punctuation, each per piece. Menus have many short
pieces without punctuation, prose has few long ones with much. Both ratios are
smoothed over neighbouring paths in page order, fused by multiplication, and
compared with a threshold drawn from the page itself. The text of the paths above
it is the main text.

Two priors enter the ratios. Paths through elements that HTML or common class
names set aside for other purposes (navigation, adverts, forms, comments...) score
nothing, unless such an element wraps the article or most of the text, as a form
or a "has-sidebar" may. Paths within the article share their best ratios, so that
headings, lists and short paragraphs stay with it; a container with a class or id of
its own shares among its own paths only, and so has to earn its place. The article is what
the page marks as such, or else the element that directly holds the best path's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The attributes of a tag. A quote opens a value only right after an equals sign, and only if it is closed.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
#: A comment, an element whose content is no markup, a declaration, or a tag with its name and attributes. Any of them may end with the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|textarea|noscript|template|iframe|svg|title)(?=[\s/>]){ATTRIBUTES}(?:\Z|>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z))"
    r"|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)",
    re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
#: Elements that the start of another one closes, as their end tags may be left out.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LIST_BOUNDS = frozenset("ul ol dl table select".split())
#: Elements that hold a part of a page, which may play a part of its own within the article if it has a name.
CONTAINERS = frozenset("div section aside".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form login menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "reply response responses search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: The part of the text above which an element is not set aside: if words in its names or a form hint at it, and if it is called so outright.
MOST = {1: 0.5, 2: 0.9}
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
#: Smoothing weights of a path and its neighbours on either side in page order.
KERNEL = np.array([0.25, 0.5, 0.25])
#: The part of the page's best fused ratio that content must reach.
THRESHOLD = 0.1


def aside_hint(name: str, attributes: str, names: set[str], in_article: bool) -> int:
    """2 for an element that is called something to set aside, 1 for one with a mere hint at it, else 0."""
    if name in ("html", "body"):
        return 0
    called = {word for m in NAMED.finditer(attributes) for word in (m[1] or m[2] or m[3] or "").lower().split()}
    if name in ASIDE_TAGS and name != "form" or name not in ARTICLE_TAGS and called & ASIDE_NAMES - {"form"}:
        return 2
    return int(name == "form" or bool(names & ASIDE_NAMES) or not in_article and ("header" in names or name == "header"))


def set_aside(parents: list[int], hints: list[int], marked: list[int], lengths: list[int]) -> list[bool]:
    """Whether each element, or one around it, is set aside. Parents come before their children, the page itself first.

    The page's article is the longest element marked as one, preferably without a
    hint, if it has half as much text as lies outside all hints or more.
    """
    hinted, whole = [False] * len(parents), lengths.copy()
    for i in range(1, len(parents)):
        hinted[i] = hinted[parents[i]] or hints[i] > 0
    if not any(hinted):
        return hinted
    for i in range(len(parents) - 1, 0, -1):
        whole[parents[i]] += whole[i]
    outside = sum(n for n, h in zip(lengths, hinted) if not h)
    article = max((i for i in marked if whole[i] and 2 * whole[i] >= outside), key=lambda i: (not hints[i], whole[i]), default=0)
    around, i = {article}, article
    while i:
        i = parents[i]
        around.add(i)
    aside, within = [False] * len(parents), [article == 0] * len(parents)
    for i in range(1, len(parents)):
        within[i] = within[parents[i]] or i == article
        text = whole[article if within[i] else 0]
        aside[i] = aside[parents[i]] or hints[i] > 0 and i not in around and whole[i] <= MOST[hints[i]] * text
    return aside


class Paths:
    """The tag paths of a page, each numbered after the path that it continues; number 0 is the page itself."""

    def __init__(self):
        self.numbers: dict[tuple[int, str], int] = {}
        self.parents, self.tags = [0], [""]

    def below(self, parent: int, tag: str) -> int:
        number = self.numbers.setdefault((parent, tag), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            self.tags.append(tag)
        return number

    def name(self, path: int) -> str:
        return self.tags[path].partition(".")[0]

    def parts(self) -> list[int]:
        """For each path the innermost container with a name that it leads through, or 0; -1 for headings, which serve all parts."""
        part = [0]
        for i in range(1, len(self.parents)):
            named = "." in self.tags[i] and self.name(i) in CONTAINERS
            part.append(-1 if self.name(i) in HEADINGS else i if named else part[self.parents[i]])
        return part

    def under(self, top: int) -> list[bool]:
        inside = [top == 0]
        for i in range(1, len(self.parents)):
            inside.append(i == top or inside[self.parents[i]])
        return inside


def text_nodes(page: str) -> tuple[Paths, list[tuple[int, bool, bool, int, str]]]:
    """The page's tag paths, and its pieces of text as (path, set aside, within an article, number of the block, text) in page order.

    Every tag is looked at once; open elements are only searched for one that is known to be there.
    """
    paths = Paths()
    stack: list[tuple[str, int, bool, int]] = []  # name, element, within an article, path
    opened: Counter[str] = Counter()
    parents, hints, marked, lengths = [0], [0], [], [0]
    pieces = []
    block = at = 0

    def piece(stop: int):
        raw = page[at:stop]
        if raw:
            _, element, article, path = stack[-1] if stack else ("", 0, False, 0)
            text = html.unescape(raw)
            lengths[element] += len(text.strip())
            pieces.append((path, element, article, block, text))

    def close(depth: int):
        opened.subtract(s[0] for s in stack[depth:])
        del stack[depth:]

    for tag in MARKUP.finditer(page):
        piece(tag.start())
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            block += 1
        if tag[2]:
            if opened[name] > 0:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
            continue
        if name in VOID:
            continue
        closes = CLOSED_BY_NEXT.get(name, frozenset())
        if name not in INLINE:
            closes = closes | {"p"}
        if any(opened[c] > 0 for c in closes):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in closes:
                    close(depth)
                    break
                if stack[depth][0] in LIST_BOUNDS:
                    break
        names = {part for m in NAMED.finditer(tag[4]) for part in NAME_PART.findall((m[1] or m[2] or m[3] or "").lower())}
        _, parent, article, path = stack[-1] if stack else ("", 0, False, 0)
        if name in ARTICLE_TAGS or "main" in names and not names & ASIDE_NAMES:
            marked.append(len(parents))
        article = article or name in ARTICLE_TAGS or "main" in names
        stack.append((name, len(parents), article, paths.below(path, ".".join([name, *sorted(names)]))))
        opened[name] += 1
        parents.append(parent)
        hints.append(aside_hint(name, tag[4], names, article))
        lengths.append(0)
    piece(len(page))
    aside = set_aside(parents, hints, marked, lengths)
    return paths, [(path, aside[element], article, block, text) for path, element, article, block, text in pieces]


def main_text(page: str) -> str:
    """The page's main text with white space runs as one space; empty for a page without any."""
    tree, nodes = text_nodes(page)
    rows: dict[tuple[int, bool], int] = {}  # of two like elements one may be set aside
    for path, aside, *_ in nodes:
        rows.setdefault((path, aside), len(rows))
    if not rows:
        return ""
    figures = np.zeros((len(rows), 3))
    usable, shared = np.ones(len(rows), bool), np.zeros(len(rows), bool)
    for path, aside, article, _, text in nodes:
        row, length = rows[path, aside], len(text.strip())
        figures[row] += length, len(PUNCTUATION.findall(text)), length > 0
        usable[row], shared[row] = not aside, article
    ratios = figures[:, :2] / np.maximum(figures[:, 2:], 1)
    ratios[:, 1] += 0.1  # prose may do without punctuation for a while
    ratios[~usable] = 0
    smooth = np.stack([np.convolve(np.pad(r, 1), KERNEL, "valid") for r in ratios.T], axis=1)
    if not (shared & usable).any():
        holder, _ = list(rows)[int((smooth.prod(1) * usable).argmax())]
        above = holder
        while above:
            if tree.name(above) == "p":
                holder = above
            above = tree.parents[above]
        holder = tree.parents[holder]
        if holder and tree.name(holder) not in ("html", "body"):
            inside = tree.under(holder)
            shared = np.array([inside[path] for path, _ in rows])
    within, part = shared & usable, np.array(tree.parts())[[path for path, _ in rows]]
    for own in np.unique(part[within]):  # each named part of the article stands or falls as a whole
        members = within & (part == own)
        smooth[members] = np.maximum(smooth[members], ratios[within if own < 0 else members].max(0))
    fused = smooth.prod(1) * usable
    content = usable & (fused >= THRESHOLD * fused.max()) & (fused > 0)
    parts, last = [], None
    for path, aside, _, block, text in nodes:
        if content[rows[path, aside]]:
            parts += [" ", text] if last not in (None, block) else [text]
            last = block
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its HTML and with ``text``, for every row. A null or empty page has an empty text.

    A column of the input that is itself called ``text`` is replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*others, "text"])

    return pages.select(*others, html_col).mapInArrow(extract, pages.select(others).schema.add("text", "string"))

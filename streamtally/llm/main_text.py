"""Main text of web pages: the best-scoring run of lines.

A page is read as a row of lines, the stretches of text between the tags of
its blocks.  Words score positive or negative and tags negative; a linear scan
finds the contiguous run of lines with the largest sum.  What a word counts for depends
on how it stands: in a link, in a heading, in a kind of container that holds
much of the page's text, or in one that holds little.  These weights are
learned from pages that mark their article: each is the log of how much more
often such a word stands inside the article than outside it.

Names such as "sidebar" and elements such as ``nav`` count against the text
they hold, unless they hold the article itself.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import slices, with_results

# Elements whose content is no text, up to their end tag.
RAW = ("script", "style", "noscript", "template", "textarea", "svg", "iframe", "title")

# Elements that rarely hold main text, and those that mark it.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "header"}
MARKS = {"article", "main"}

# Elements that hold other blocks.
HOLDERS = ASIDE | MARKS | {"div", "section", "ul", "ol", "table", "td", "figure", "details", "a", "h1", "h2", "h3"}
HEADINGS = {"h1", "h2", "h3"}
GROUPS = ASIDE | MARKS | {"div", "section", "td"}

# Elements that stand within a line of text.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)

# Words of class, id and role attributes that name menus, adverts and notices, and those that name comments.
NAMED_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|menu|modal|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
NAMED_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[\s_-])", re.I)

# A tag's name, then its attributes; each part is read once, so that broken pages take no longer.
_NAME = re.compile(r"</?([a-z][^\s/>]*)", re.I)
_ATTRIBUTES = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"?|'[^']*+'?)?+)*+")
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_DIGITS = re.compile(r"\d+")

# Weights of words and of a block's tag where none are learned.
PLAIN = {"much": 1.0, "little": -1.0, "heading": 1.0, "link": -1.0, "tag": -0.25}
LARGEST, LEAST_IN_ARTICLE = 4.0, 0.5
MUCH = 1 / 3  # what a kind of container must hold of the words that the fullest kind holds


@dataclass
class _Element:
    """An open or closed element: what it is and what it holds."""

    parent: int
    tag: str = ""
    kind: tuple | None = None
    hint: str = ""  # "aside", "named" or "comments"
    marked: bool = False
    linked: bool = False
    heading: bool = False
    words: int = 0
    holds_mark: bool = False
    holds_title: bool = False
    aside: bool = False


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The page's stretches of text ("", text, "") and tags ("<" or "</", name, attributes) in order.

    Reads every character a fixed number of times.  A comment, script or tag that never ends goes on to the page's end.
    """
    at, unclosed = 0, set()
    lower = page.lower() if len(page.lower()) == len(page) else page
    while at < len(page):
        start = page.find("<", at)
        while start >= 0 and not (page[start + 1 : start + 2].isalpha() or page[start + 1 : start + 2] in ("/", "!", "?")):
            start = page.find("<", start + 1)
        if start < 0:
            yield "", page[at:], ""
            return
        if start > at:
            yield "", page[at:start], ""
        name = _NAME.match(page, start)
        if not name:  # a comment, a declaration, or no tag at all
            end, size = (page.find("-->", start + 4), 3) if page.startswith("<!--", start) else (page.find(">", start), 1)
            if end < 0:
                return
            at = end + size
            continue
        attributes = _ATTRIBUTES.match(page, name.end())
        if attributes.end() == len(page):
            return
        at, tag = attributes.end() + 1, name[1].lower()
        ends = page[start + 1] == "/"
        if tag in RAW:
            close = -1 if ends or tag in unclosed else lower.find("</" + tag, at)
            if close >= 0:
                at = page.find(">", close) + 1 or len(page)
            elif not ends:
                unclosed.add(tag)
                if tag in ("script", "style"):
                    return
            continue
        yield "</" if ends else "<", tag, attributes[0]


def read_lines(page: str) -> list[tuple[str, list[tuple[str, int, bool]], int, bool]]:
    """The page's lines in order: (text, its words as (kind, count, in the marked article), tags before it, aside)."""
    elements, stack, open_ = [_Element(0, kind=())], [0], Counter()
    lines: list[tuple[list[tuple[str, int]], int]] = [([], 0)]
    for what, name, attributes in _tokens(page):
        if not what:
            lines[-1][0].append((name, stack[-1]))
            continue
        if name == "br":
            lines[-1][0].append((" ", stack[-1]))
        elif name not in INLINE:
            if any(not text.isspace() for text, _ in lines[-1][0]):
                lines.append(([], 1))
            else:
                lines[-1] = ([], lines[-1][1] + 1)
        if name not in HOLDERS:
            continue
        if what == "</":
            while open_[name]:
                closed = elements[stack.pop()].tag
                open_[closed] -= 1
                if closed == name:
                    break
        else:
            elements.append(_opened(name, attributes, stack[-1], elements[stack[-1]]))
            stack.append(len(elements) - 1)
            open_[name] += 1
    return _described(lines, elements)


def _opened(tag: str, attributes: str, parent: int, outer: _Element) -> _Element:
    new = _Element(parent, tag, outer.kind, marked=outer.marked, linked=outer.linked or tag == "a", heading=outer.heading or tag in HEADINGS)
    if tag == "a" or tag in HEADINGS:
        return new
    names = " ".join(x for found in _NAMES.findall(attributes) for x in found if x)
    if tag in GROUPS:
        new.kind = (hash(outer.kind), tag, _DIGITS.sub("", names))
    if NAMED_COMMENTS.search(names):
        new.hint = "comments"
    elif tag in MARKS or "articlebody" in names.lower():
        new.marked = True
    elif tag in ASIDE:
        new.hint = "" if tag == "header" and outer.marked else "aside"
    elif NAMED_ASIDE.search(names):
        new.hint = "named"
    return new


def _described(lines: list, elements: list[_Element]) -> list:
    """Judge the elements by all they hold, then the words of each line by their element."""
    counted = [[(text, at, len(text.split())) for text, at in parts] for parts, _ in lines]
    for parts in counted:
        for _, at, n in parts:
            elements[at].words += 0 if elements[at].linked else n
    own = [e.words for e in elements]
    for e in reversed(elements[1:]):
        outer = elements[e.parent]
        outer.words += e.words
        outer.holds_mark |= e.holds_mark or (e.marked and not e.hint)
        outer.holds_title |= e.holds_title or e.tag == "h1"
    for e in elements[1:]:
        most = 2 * e.words > elements[0].words
        around = e.holds_mark and not elements[e.parent].marked
        void = around or (e.hint == "named" and (e.holds_title or most)) or (e.tag == "form" and most)
        e.aside = bool(e.hint and not void) or (elements[e.parent].aside and not (e.marked and not elements[e.parent].marked))
    held: Counter = Counter()
    for e, n in zip(elements, own):
        if not e.aside:
            held[e.kind] += n
    much = MUCH * max(held.values(), default=0)
    out = []
    for (_, tags), parts in zip(lines, counted):
        words, aside = [], True
        for _, at, n in parts:
            e = elements[at]
            if n:
                aside &= e.aside
                words.append(("link" if e.linked else "heading" if e.heading else "much" if held[e.kind] >= much else "little", n, e.marked))
        text = " ".join(html.unescape("".join(text for text, at, _ in parts if not elements[at].aside or aside)).split())
        out.append((text, words, tags, aside and bool(words)))
    return out


def learn_weights(pages: DataFrame, page: str = "html", limit: int = 2000) -> dict[str, float]:
    """Weights of words and tags from labelled pages.

    Labelled are those of about ``limit`` pages that mark their article
    themselves, with an ``article`` or ``main`` element.  Menus and the like,
    known by their element or name, don't count.  Without such pages the
    weights are empty and the scan falls back on fixed ones.
    """
    rows = pages.select(F.col(page).alias("text")).where(F.lower("text").rlike("<(article|main)[ >]"))
    n = rows.count()
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, limit / max(n, 1))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for part in slices(batch, 0):
                for one in part.column(0).to_pylist():
                    for _, words, tags, aside in read_lines(one):
                        if words and not aside:
                            (inside if words[0][2] else outside)["tag"] += tags
                            for kind, n, marked in words:
                                (inside if marked else outside)[kind] += n
        values = [pa.array([c[k] for k in PLAIN], pa.int64()) for c in (inside, outside)]
        yield pa.RecordBatch.from_arrays([pa.array(list(PLAIN)), *values], names=["kind", "inside", "outside"])

    totals = sample.mapInArrow(count, "kind string, inside long, outside long").groupBy("kind").agg(F.sum("inside"), F.sum("outside"))
    weights = {}
    for kind, inside, outside in totals.collect():
        if inside + outside:
            odds = max(-LARGEST, min(LARGEST, math.log((inside + 1) / (outside + 1))))
            # Whatever the sample says, tags cost a little and large containers hold text.
            weights[kind] = max(-0.5, min(odds, -0.1)) if kind == "tag" else max(odds, LEAST_IN_ARTICLE) if kind == "much" else odds
    return weights


def extract(page: str, weights: dict[str, float]) -> str:
    """The page's main text, one line per block."""
    lines = read_lines(page)
    weights = PLAIN | weights
    marks = any(marked for _, words, _, aside in lines if not aside for _, _, marked in words)
    best, total, begin, span = 0.0, 0.0, 0, (0, 0)
    for i, (_, words, tags, aside) in enumerate(lines):
        total += weights["tag"] * tags
        if total <= 0:
            total, begin = 0.0, i
        for kind, n, marked in words:
            weight = -1.0 if aside else max(weights[kind], LEAST_IN_ARTICLE) if marked else -LARGEST if marks else weights[kind]
            total += weight * n
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, span = total, (begin, i + 1)
    return "\n".join(text for text, _, _, aside in lines[slice(*span)] if text and not aside)


def extract_main_text(pages: DataFrame, weights: dict[str, float], page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of every whole page, and ``n_chars``, its code points.

    Null and empty pages and pages without text give an empty text.
    """

    def compute(column: pa.Array) -> list:
        texts = [extract(p, weights) for p in column.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return with_results(pages, page, [("text", T.StringType()), ("n_chars", T.LongType())], compute, keep)

"""Main text of web pages, from the density of text along the page.

The standard library's parser streams tags and text; text between block-level
tags makes a line. Lines inside navigation, forms, adverts and the like weigh
nothing, unless it turns out to hold the article itself; the others weigh their
characters per tag. The weights are smoothed
with a Gaussian, and lines above the threshold form the content cluster. The
text is that of the outermost article and main elements when they hold most of
the cluster, and otherwise of the innermost element that holds all of it: all
lines there are kept, short ones too, but for links alone before and after the cluster.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never prose, and those that stand beside an article.
UNREAD = {"script", "style", "noscript", "template", "head", "button", "select", "textarea",
          "iframe", "object", "svg", "canvas"}
ASIDES = {"nav", "footer", "aside", "menu"}
SKIPPED = UNREAD | ASIDES | {"form", "dialog"}
# Names in class, id or role that mark the same kinds of content.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsored", "promo",
         "banner", "cookie", "cookies", "consent", "notice", "notices", "popup", "modal", "nav",
         "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer",
         "comment", "comments", "disqus", "replies", "share", "sharing", "social", "related",
         "newsletter", "subscribe", "login", "search", "pagination", "complementary",
         "contentinfo", "hidden"}
# Dropped outside an article only: inside one they hold its headline.
HEADERS = {"header", "masthead"}
# Add only place or shape to such a name: site-footer, ad-container.
PLACES = {"site", "page", "main", "top", "bottom", "left", "right", "container", "wrapper", "box",
          "bar", "block", "area", "list", "links", "buttons", "posts", "widget"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd",
          "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
          "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
          "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "title", "tr", "ul"}
ARTICLES = {"article", "main"}
HEAD_PARTS = {"html", "head", "title", "base", "link", "meta", "script", "style", "noscript", "template"}
# Elements whose end tag may be left out: what ends them when it starts, and where the search stops.
_ROWS, _LISTS = {"tbody", "thead", "tfoot"}, {"ul", "ol", "menu"}
ENDED = {"li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "tr": ({"tr"}, {"table"}), **dict.fromkeys(_ROWS, (_ROWS, {"table"}))}
REGIONS = {"html", "body", "article", "main", "section", "div", "table", "tr", "td"}
SIGMA, HOLDS, MOSTLY = 2.0, 0.8, 0.8
# What text counts as when marked elements are searched for the article.
NEVER, BESIDE, PAGE, ARTICLE = range(4)

_NAME_PARTS = re.compile(r"[A-Za-z]+")
_CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


def _marked(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether a name of the element says that it stands beside the article.

    Names count whole: ``sidebar`` does, ``has-sidebar`` does not. Ids of
    headings, and inside an article of all but ``div``, are targets of links
    that tell the subject.
    """
    marks = MARKS if in_article else MARKS | HEADERS
    for kind, names in attrs:
        if not names or kind not in ("class", "id", "role"):
            continue
        if kind == "id" and (tag in HEADINGS or in_article and tag != "div"):
            continue
        for name in names.lower().split():
            words = set(_NAME_PARTS.findall(name)) - PLACES
            if words and words <= marks:
                return True
    return False


def _holders(held: Counter[tuple[int, tuple[int, ...]]]) -> set[int]:
    """Marked elements that hold the article, from the text inside each chain of them.

    Where the page has article or main elements, those with more of their text
    than stands outside all marked elements; elsewhere those with most of the
    page's text.
    """
    kind = max((kind for kind, _ in held), default=PAGE)
    chains = [(marks, size) for (k, marks), size in held.items() if k == kind]
    half = sum(size for _, size in chains) / 2
    spared: set[int] = set()
    while True:
        inside: Counter[int] = Counter()
        for marks, size in chains:
            inside[next((m for m in marks if m not in spared), -1)] += size
        outside = inside.pop(-1, 0)
        more = {m for m, size in inside.items() if size > (outside if kind == ARTICLE else half)}
        if not more:
            return spared
        spared |= more


class _Lines(HTMLParser):
    """Collects lines: text, tags met, characters in links, number of the innermost region.

    Marked elements are dropped, except those whose numbers are in ``spared``.
    """

    def __init__(self, spared: set[int]) -> None:
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.marked = 0
        self.held: Counter[tuple[int, tuple[int, ...]]] = Counter()
        # Tag, dropped, innermost region or -1, kind of text and numbers of the marked elements around.
        self.stack: list[tuple[str, bool, int, int, tuple[int, ...]]] = []
        self.open: Counter[str] = Counter()
        self.regions: list[tuple[str, int]] = []  # tag and the region around it, or -1
        self.lines: list[tuple[str, int, int, int]] = []
        self._text: list[str] = []
        self._tags = self._linked = self._dropped = 0

    def flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text or self._dropped:  # a dropped line stays as an empty one between the others
            self.lines.append((text, self._tags, self._linked, self.stack[-1][2] if self.stack else -1))
            self._tags = self._linked = self._dropped = 0
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            # An open paragraph ends where the next block begins.
            self._close("p")
        elif tag == "br":
            self._text.append(" ")
        self._tags += 1
        if tag not in HEAD_PARTS:
            self._close("head")
        if tag in ENDED:
            self._end_before(*ENDED[tag])
        if tag in VOID:
            return
        _, dropped, region, kind, marks = self.stack[-1] if self.stack else ("", False, -1, PAGE, ())
        in_article = any(self.open[t] for t in ARTICLES)
        if tag in UNREAD:
            dropped, kind = True, NEVER
        elif tag in SKIPPED or not in_article and tag in HEADERS or (
                tag not in ("html", "body", "article", "main") and _marked(tag, attrs, in_article)):
            dropped = dropped or self.marked not in self.spared
            marks += (self.marked,)
            self.marked += 1
        if kind != NEVER and (tag in ASIDES or tag in ARTICLES):
            kind = ARTICLE if tag in ARTICLES else BESIDE
        if tag in REGIONS:
            self.regions.append((tag, region))
            region = len(self.regions) - 1
        self.stack.append((tag, dropped, region, kind, marks))
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self._tags += 1
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and what was left open in it."""
        for i in range(len(self.stack) - 1, -1, -1) if self.open[tag] else ():
            if self.stack[i][0] == tag:
                self._cut(i)
                return
            if self.stack[i][0] in REGIONS and tag not in REGIONS and tag not in SKIPPED:
                return  # a stray end tag does not close the region around it

    def _end_before(self, ended: set[str], around: set[str]) -> None:
        """Close the elements ``ended`` that are open inside the nearest of ``around``."""
        if not any(self.open[t] for t in ended):
            return
        start = len(self.stack)
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in around:
                break
            if self.stack[i][0] in ended:
                start = i
        self._cut(start)

    def _cut(self, start: int) -> None:
        self.open.subtract(e[0] for e in self.stack[start:])
        del self.stack[start:]

    def handle_data(self, data: str) -> None:
        _, dropped, _, kind, marks = self.stack[-1] if self.stack else ("", False, -1, PAGE, ())
        near = {e[0] for e in self.stack[-4:]}
        linked = "a" in near and near.isdisjoint(HEADINGS)
        if kind >= PAGE and not linked and (size := len(data.strip())):
            self.held[kind, marks] += size
        if dropped:
            self._dropped += len(data)
            return
        self._text.append(data)
        if linked:
            self._linked += len(data)


def _read(html: str, spared: set[int]) -> _Lines:
    parser = _Lines(spared)
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser


def _smooth(weights: np.ndarray) -> np.ndarray:
    reach = np.arange(-int(3 * SIGMA), int(3 * SIGMA) + 1)
    kernel = np.exp(-reach**2 / (2 * SIGMA**2))
    padded = np.pad(weights, len(reach) // 2)
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """Text of the page's article: its blocks in order, joined by two line ends.

    White space inside a block becomes one space and character references are
    decoded. A page without text, or null, gives an empty text. A tag cut off
    at the end of the page is ignored.
    """
    if not html:
        return ""
    html = _CUT_TAG.sub("", html)
    parser = _read(html, set())
    if spared := _holders(parser.held):
        parser = _read(html, spared)
    lines = parser.lines
    kept = np.array([bool(text) for text, *_ in lines], dtype=bool)
    if not kept.any():
        return ""
    ratio = np.array([max(0, len(text) - linked) / max(1, tags)
                      for text, tags, linked, _ in lines]) * kept
    smooth = _smooth(ratio)
    content = kept & (smooth >= smooth[kept].std() * 0.5)
    if not content.any():
        content = kept
    mass = np.array([len(line[0]) for line in lines]) * content
    # The last entry stands for the page outside all regions. Outer regions come before inner ones.
    tags, around = zip(*parser.regions, ("", -1))
    held, home = np.zeros(len(tags)), np.full(len(tags), -1)
    np.add.at(held, [line[3] for line in lines], mass)
    for region in range(len(tags) - 2, -1, -1):
        held[around[region]] += held[region]
    for region in range(len(tags) - 1):
        outer = home[around[region]]
        home[region] = region if outer < 0 and tags[region] in ARTICLES else outer
    articles = {home[line[3]] for size, line in zip(mass, lines) if size and home[line[3]] >= 0}
    in_article = bool(articles) and held[list(articles)].sum() >= HOLDS * mass.sum()
    chosen = articles if in_article else set(np.flatnonzero(held[:-1] == mass.sum())[-1:])
    inside = np.full(len(tags), not chosen)
    for region in range(len(tags) - 1):
        inside[region] = region in chosen or inside[around[region]]
    kept &= inside[[line[3] for line in lines]]
    if not in_article:  # menus: links alone before and after the cluster's own words
        links = np.array([linked >= MOSTLY * len(text) for text, _, linked, _ in lines])
        own = np.flatnonzero(content & ~links)
        if len(own):
            kept[:own[0]] &= ~links[:own[0]]
            kept[own[-1]:] &= ~links[own[-1]:]
    return "\n\n".join(line[0] for line, keep in zip(lines, kept) if keep)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    Every row gives one row, repeated ones too. Null or textless pages get an
    empty text. Other columns are ignored.
    """
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    extracted = F.pandas_udf(texts, "string")(F.col(html_col))
    return (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         extracted.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))

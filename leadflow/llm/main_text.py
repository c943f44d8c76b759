"""Main text of web pages, by text-to-tag ratios.

The standard library's parser streams a page's events. Every block element starts a new
line, which has a length of text outside links and a number of tags. Articles show as
long runs of lines with much text per tag, menus as runs with little. The ratios are
smoothed with a Gaussian and compared with a threshold; the elements that directly hold
the lines above it are the page's content regions. Every block of a content region stays,
lists of links too. Outside them, lines and elements made up of links are left out.

Names decide only what the ratios can't tell, since adverts, notices and readers'
comments are prose like the article: elements named as such by their tag, class, id or
role are left out, but not if the article is inside them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import map_batches

SMOOTH_LINES = 1.5  # standard deviation of the smoothing, in lines

LINKED_LINE = 0.8  # share of link text that makes a line one of a menu
LINKED_REGION = 0.4  # the same for all text of an element outside the content regions

# Elements without readable text of an article. They may stand within a sentence and don't end a line.
HIDDEN = frozenset("annotation annotation-xml audio button canvas head iframe noscript object script select style svg template textarea title video".split())
# Elements that stand beside an article, unless the article itself is inside.
BESIDE = frozenset("aside dialog footer form menu nav".split())
# Elements that can be hidden by what their attributes say.
REGIONS = frozenset("article body div main section table td ul ol dl figure header p h1 h2 h3 h4 h5 h6 span blockquote".split())
# Elements that hold the blocks of an article.
CONTAINERS = frozenset("article div main section td".split())
# Elements that begin a new line (as do all regions but span).
BREAKS = frozenset("address caption center dd details dt fieldset figcaption hr li pre summary tbody tfoot th thead tr".split()) | (REGIONS - {"span"})
# Elements that end by themselves when the next one begins.
CLOSES = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Whole class names, ids and roles. Those of the first kind are never a name for the page's layout.
_OWNER = r"(?:(?!(?:has|hide|no|show|with|without)[_-])[a-z0-9]+[_-]+)*"  # as in "reader-comments", but not "no-comments"
_PARTS = (
    r"(?:[_-]*(?:area|banner|bar|block|body|bottom|box|buttons?|consent|container|content|feed|form|icons?|inner|items?|label|left|links?|list|menu|notice"
    r"|overlay|popup|posts?|right|section|signup|slot|thread|title|top|unit|widget|wrap(?:per)?|\d+))*"
)
NOT_ARTICLE = re.compile(
    rf"{_OWNER}(?:breadcrumbs?|comments?|disqus|newsletter|pagination){_PARTS}|(?:consent|cookies?|related|repl(?:y|ies)|subscribe){_PARTS}", re.IGNORECASE
)
MAYBE_LAYOUT = re.compile(
    rf"(?:(?:bottom|global|left|main|page|primary|right|secondary|site|top)[_-])?(?:menu|nav|navbar|navigation){_PARTS}"
    rf"|{_OWNER}(?:ads?|advert\w*|footer|notices?|promo\w*|side-?bar|sponsor\w*){_PARTS}"
    rf"|(?:banner|popup|search|shar(?:e|ing)|social|widget){_PARTS}"
    r"|(?:global|main|site|top)[_-]header|complementary|contentinfo|masthead|modal|toolbar",
    re.IGNORECASE,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _named(pattern: re.Pattern, attrs: list[tuple[str, str | None]], with_id: bool) -> bool:
    keys = ("class", "role", "id") if with_id else ("class", "role")
    return any(pattern.fullmatch(name) for k, v in attrs if k in keys and v for name in v.split())


class _Lines(HTMLParser):
    """Collects lines as (text, tags, text within links, enclosing regions)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool]] = []  # (tag, number of the region, hidden)
        self.regions: tuple[int, ...] = ()
        self.headings: set[int] = set()
        self.beside: dict[int, bool] = {}  # regions that may be hidden, and whether much text speaks against it
        self.articles: list[tuple[str, tuple[int, ...]]] = []  # (tag, enclosing regions)
        self.containers: set[int] = set()
        self.hidden = 0
        self.count = self.tags = self.linked = self.in_link = 0
        self.text: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.regions))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = 1
        elif tag == "br":
            self.text.append(" ")
        if tag == "body" or (tag in BREAKS and self.open and self.open[-1][0] == "head"):
            self.leave("head")
        hides = tag in HIDDEN
        if not hides and tag not in REGIONS and tag not in BESIDE:
            if tag in BREAKS:
                self.end_line()
            return
        if tag != "span" and not hides:
            self.end_line()
            if self.open and self.open[-1][0] in CLOSES:
                self.leave(self.open[-1][0])
        in_article = any(x[0] in ("article", "main") for x in self.open)
        self.count += 1
        if tag in BESIDE or (tag == "header" and not in_article):
            self.beside[self.count] = tag in ("form", "header")
        elif tag not in ("body", "article", "main") and not hides:
            # The id of a heading, or of a section within an article, may just repeat the heading's words.
            named = tag not in HEADINGS
            sure = _named(NOT_ARTICLE, attrs, named) or any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
            if sure or _named(MAYBE_LAYOUT, attrs, named and not (tag == "section" and in_article)):
                if tag == "span":
                    hides = True
                else:
                    self.beside[self.count] = not sure
        self.open.append((tag, self.count, hides))
        self.regions += (self.count,)
        if tag in CONTAINERS:
            self.containers.add(self.count)
        if tag in ("article", "main"):
            self.articles.append((tag, self.regions))
        elif tag == "h1":
            self.headings.add(self.count)
        self.hidden += hides

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":
            self.handle_endtag(tag)

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that is still open within it."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.hidden -= sum(x[2] for x in self.open[k:])
                del self.open[k:]
                self.regions = self.regions[:k]
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = 0
        elif tag in BREAKS or tag in BESIDE:
            self.end_line()
        if tag in REGIONS or tag in HIDDEN or tag in BESIDE:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def shown(self) -> list[tuple[str, int, int, tuple[int, ...]]]:
        """The lines outside menus, adverts and the like.

        An element that looks like one of these by its name is shown if it holds the main
        element, the only articles with a main heading, or most of the page's text: then it
        is a wrapper for the layout.
        """
        hidden = set(self.beside)
        titled = {k for *_, regions in self.lines if not self.headings.isdisjoint(regions) for k in regions}
        outside = any(hidden.isdisjoint(regions) for _, regions in self.articles)
        for tag, regions in self.articles:
            if tag == "main" or (not outside and regions[-1] in titled):
                hidden.difference_update(regions)
        sure = {k for k in hidden if not self.beside[k]}
        total, sizes = 0, dict.fromkeys(hidden - sure, 0)
        for text, _, linked, regions in self.lines:
            if sure.isdisjoint(regions):
                total += max(0, len(text) - linked)
                for k in hidden.intersection(regions):
                    sizes[k] += max(0, len(text) - linked)
        hidden -= {k for k, n in sizes.items() if n > total / 2}
        return [x for x in self.lines if hidden.isdisjoint(x[3])]


def smoothed(ratios: np.ndarray, width: float = SMOOTH_LINES) -> np.ndarray:
    """The ratios after Gaussian smoothing; the ends are averaged over the lines that exist."""
    reach = np.arange(-int(3 * width), int(3 * width) + 1)
    kernel = np.exp(-0.5 * (reach / width) ** 2)
    middle = slice(int(3 * width), int(3 * width) + ratios.size)
    return np.convolve(ratios, kernel)[middle] / np.convolve(np.ones(ratios.size), kernel)[middle]


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by an empty line."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.shown()
    if not lines:
        return ""
    plain = np.array([max(0, len(text) - linked) for text, _, linked, _ in lines], np.float64)
    ratios = smoothed(plain / np.maximum(1, [x[1] for x in lines]))
    dense = ratios >= min(ratios.std(), ratios.mean())

    articles = {regions[-1] for _, regions in parser.articles}
    holders = [next((k for k in reversed(regions) if k in parser.containers), 0) for *_, regions in lines]  # 0: the page itself
    sizes, links = Counter(), Counter()
    for (text, _, linked, _), holder in zip(lines, holders, strict=True):
        sizes[holder] += len(text)
        links[holder] += linked

    content: set[int] = set()  # the content regions seen so far: a menu stands before the text, a list of sources after it
    chosen = {k for k, x, is_dense in zip(holders, lines, dense, strict=True) if k and is_dense and x[2] <= LINKED_REGION * len(x[0])}
    kept = []
    for (text, _, linked, regions), holder, is_dense in zip(lines, holders, dense, strict=True):
        is_menu = linked > LINKED_LINE * len(text)
        if is_dense and not is_menu and holder in chosen:
            content.add(holder)
        if not articles.isdisjoint(regions) or not content.isdisjoint(regions):
            kept.append(text)
        elif not is_menu and (holder == 0 or holder in chosen or links[holder] <= LINKED_REGION * sizes[holder]):
            kept.append(text)  # a short lead, section or closing block belongs to the article wherever it stands
    return "\n\n".join(kept)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    A page that is null, empty or has no text gets an empty text. All rows are kept,
    null and repeated ids too; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [main_text(html.as_py()) for html in batch.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    given = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    return given.transform(map_batches, run, "page_id long, url string, text string, n_chars long")

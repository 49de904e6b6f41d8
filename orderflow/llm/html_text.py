"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's events. Block-level tags cut the
text into lines, each with its number of tags. The ratio of characters to tags
is smoothed over neighbouring lines with a Gaussian, and lines above a threshold
mark the content. The smallest element that holds most of the marked text is
widened to the article or main element around it, or else to the element that
holds all marked text. All lines of this region are kept in page order, short ones
included.

Menus, footers, sidebars, forms, adverts, notices, reader comments, scripts and
styles are recognised by tag, role, class or id and left out wherever they are.
Classes and ids also describe layout, so an element that they name is kept if it
is or holds an article or main element, or holds most of the page's other text.
A header is left out unless it belongs to the article.

A null or empty page, or one without text, has the empty text. Unclosed and
stray tags and conditional marks are accepted. Repeated rows each get their own result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGMA = 1.0
THRESHOLD = 0.5
REGION_SHARE = 0.8

_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset(
    "nav footer aside form script style noscript template head title iframe object svg canvas button select textarea menu dialog".split()
)
_LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu".split())
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " login menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion"
    " related reply replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTAINERS = frozenset("article body div main section table tbody td tr ul ol dl blockquote html center".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Lines(HTMLParser):
    """Collects (element number, tags, text) for each line of text outside the parts left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element number, left out
        self.parents = [0]
        self.tag_names = [""]
        self.named: dict[int, bool] = {}  # elements with a listed class or id; true if it has no other words
        self.articles = 0
        self.lines: list[tuple[int, int, str]] = []
        self.text: list[str] = []
        self.tags = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers of tags are not needed, and counting them takes time."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` marks of any kind up to the next ``>``, as browsers do."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.open[-1][1], self.tags, text))
            self.tags = 0
        self.text = []

    def _is_left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool | None]:
        """Whether the element is left out whatever it holds, and its value in ``named``, if any."""
        if tag in _LEFT_OUT:
            return True, None
        names: set[str] = set()
        listed: bool | None = None
        for key, value in attrs:
            if key in ("class", "id") and value:
                for name in value.split():
                    parts = {x.lower() for x in _NAME_PARTS.findall(name)}
                    names |= parts
                    if not parts.isdisjoint(_LEFT_OUT_NAMES):
                        listed = listed or parts <= _LEFT_OUT_NAMES
            elif key == "role" and value in _LEFT_OUT_ROLES or key == "hidden":
                return True, None
            elif key == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True, None
        if (tag == "header" or "header" in names) and not self.articles:
            return True, None
        if tag in ("html", "body", "main"):
            return False, None
        return tag in _INLINE and listed is not None, listed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE:
            self.end_line()
            if self.open[-1][0] == tag == "p" or self.open[-1][0] == tag == "li":
                self._close(len(self.open) - 1)
        if tag in _VOID:
            return
        left_out, listed = self._is_left_out(tag, attrs)
        if left_out or listed is not None or tag in _CONTAINERS:
            if listed is not None:
                self.named[len(self.parents)] = listed
            self.parents.append(self.open[-1][1])
            self.tag_names.append(tag)
            self.open.append((tag, len(self.parents) - 1, left_out or self.open[-1][2]))
            self.articles += tag in ("article", "main")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in _INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._close(i)
                break

    def _close(self, i: int) -> None:
        self.articles -= sum(x[0] in ("article", "main") for x in self.open[i:])
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)


def _smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), "valid")


def _totals(values: np.ndarray, owners: list[int], parents: list[int]) -> np.ndarray:
    """Sum of the lines' values within each element."""
    inside = np.zeros(len(parents), np.int64)
    np.add.at(inside, owners, values)
    for element in range(len(parents) - 1, 0, -1):
        inside[parents[element]] += inside[element]
    return inside


def _content_lines(page: _Lines) -> list[tuple[int, int, str]]:
    """The lines outside elements that are left out by class or id."""
    if not page.named:
        return page.lines
    n, parents = len(page.parents), page.parents
    text = _totals(np.array([len(x[2]) for x in page.lines], np.int64), [x[0] for x in page.lines], parents)
    around, beside = [0] * n, [False] * n  # the article around an element; whether a class or id says only that it is no content
    for e in range(1, n):
        around[e] = parents[e] if page.tag_names[parents[e]] in ("article", "main") else around[parents[e]]
        beside[e] = beside[parents[e]] or page.named.get(e, False)
    articles = [e for e in range(1, n) if page.tag_names[e] in ("article", "main") and text[e]]
    articles = [e for e in articles if not beside[e]] or articles
    longest = max((text[e] for e in articles), default=0)
    holds_article = [False] * n
    for e in articles:
        # Teasers of other articles are short beside the article itself.
        while e and 2 * text[e] >= longest and not holds_article[e]:
            holds_article[e] = True
            e = parents[e]
    out = [False] * n
    for e in range(1, n):
        holds_most = not page.named.get(e, True) and 2 * text[e] > text[around[e]] and (around[e] or not articles)
        out[e] = out[parents[e]] or e in page.named and not holds_article[e] and not holds_most
    lines, tags = [], 0
    for owner, n_tags, line in page.lines:
        tags += n_tags
        if not out[owner]:
            lines.append((owner, tags, line))
            tags = 0
    return lines


def main_text(html: str) -> str:
    """The page's content lines, joined by newlines."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _content_lines(parser)
    if not lines:
        return ""
    owners, tags, texts = zip(*lines, strict=True)
    lengths = np.array([len(t) for t in texts])
    smoothed = _smoothed(lengths / np.maximum(1, tags), SIGMA)
    marked = np.where(smoothed >= THRESHOLD * smoothed.std(), lengths, 0)
    inside = _totals(marked, list(owners), parser.parents)
    region = int(np.flatnonzero(inside >= REGION_SHARE * inside[0])[-1])
    article = region
    while article and parser.tag_names[article] not in ("article", "main"):
        article = parser.parents[article]
    region = article or int(np.flatnonzero(inside == inside[0])[-1])
    within = np.zeros(len(inside), bool)
    within[region] = True
    for element in range(region + 1, len(inside)):
        within[element] = within[parser.parents[element]]
    return "\n".join(t for owner, t in zip(owners, texts, strict=True) if within[owner])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The main ``text`` of every page, beside its id and the columns to ``keep``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h or "") for h in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=[*names, "text"])

    names = [f"kept_{i}" for i in range(len(keep) + 1)]
    source = pages.select(F.col(html_col).alias("html"), *(F.col(c).alias(n) for c, n in zip((id_col, *keep), names, strict=True)))
    schema = ", ".join(f"{n} {source.schema[n].dataType.simpleString()}" for n in names) + ", text string"
    return source.mapInArrow(extract, schema).toDF(id_col, *keep, "text")

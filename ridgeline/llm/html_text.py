"""The main text of HTML pages, from the ratio of text to tags.

The standard library's parser streams events; text is gathered into one
line per block element. Parts that are never content (menus, footers,
adverts, scripts and the like, told by their tag, role or class) are left
out as they pass. Over the remaining lines, the ratio of text to tags is
smoothed with a Gaussian, so short lines between long ones share their
neighbours' weight, and lines above the threshold mark the content. Every
container is a region. The smallest one that holds nearly all of the
content's weight is returned whole: a heading, a list or a short paragraph is
part of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("head title script style noscript template nav header footer aside form button select textarea iframe object svg canvas dialog menu".split())
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
PARTS = BLOCKS | frozenset("aside dialog footer form header menu nav".split())  # whose start ends an open paragraph
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
NOISE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|comment-?list|respond|disqus)(?:$|[\s_-])", re.I)
QUALIFIED = re.compile(r"(?<![^\s_-])(?:has|no|with)[_-]\S*", re.I)  # says what an element holds or lacks, not what it is
CONTAINERS = frozenset("article div main section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def is_noise(names: str) -> bool:
    """Whether class names or an id tell a part that is never content."""
    return bool(NOISE.search(names) and NOISE.search(QUALIFIED.sub("", names)))


class Lines(HTMLParser):
    """Collects ``lines`` of (text, tags inside, region) and the tree of regions.

    A line's region is its innermost container, or 0 for the page. ``parents``
    has the region around each region. Those in ``whole`` are not divided:
    ``article`` and ``main`` elements, and containers with a heading of their own.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.depths: dict[str, list[int]] = {}  # of the open elements, by tag
        self.blocks: list[int] = []  # depths of the open block elements
        self.dropped_at = 0  # depth at which a dropped part began
        self.regions = [(0, 0)]  # depth and number of the open ones
        self.parents = [0]
        self.whole: set[int] = set()
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.tags, self.regions[-1][1]))
        self.parts, self.tags = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Markup like ``<![if lt IE 9]>``; what is no known section is read as a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def push(self, tag: str) -> None:
        self.open.append(tag)
        self.depths.setdefault(tag, []).append(len(self.open))
        if tag in PARTS:
            self.blocks.append(len(self.open))

    def end_implied(self, tag: str) -> None:
        """Close paragraphs, list items and table cells whose end tags were left out before ``tag``."""
        while self.blocks:
            last = self.open[self.blocks[-1] - 1]
            if last != "p" and last not in CLOSED_BY.get(tag, ()):
                return
            if self.blocks[-1] <= self.dropped_at:
                self.dropped_at = 0
            self.close_from(self.blocks[-1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and not self.dropped_at:
            self.end_line()
        if tag in PARTS:
            self.end_implied(tag)
        if self.dropped_at:
            if tag not in VOID:
                self.push(tag)
            return
        self.tags += 1
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            return
        self.push(tag)
        told = dict(attrs)
        if tag in DROPPED or "hidden" in told or told.get("role") in ROLES or tag not in ("html", "body", "article", "main") and is_noise(f"{told.get('class') or ''} {told.get('id') or ''}"):
            self.end_line()
            self.dropped_at = len(self.open)
        elif tag in CONTAINERS:
            self.parents.append(self.regions[-1][1])
            self.regions.append((len(self.open), len(self.parents) - 1))
        if tag in ("article", "main", *HEADINGS) and not self.dropped_at:
            self.whole.add(self.regions[-1][1])

    def handle_endtag(self, tag: str) -> None:
        if not self.depths.get(tag):
            return
        at = self.depths[tag][-1]
        if self.dropped_at:
            if at > self.dropped_at:
                self.close_from(at)
            elif at == self.dropped_at or tag in BLOCKS:
                self.dropped_at = 0
                self.close_from(at)
            return
        if tag in BLOCKS:
            self.end_line()
        self.close_from(at)

    def close_from(self, depth: int) -> None:
        while len(self.open) >= depth:
            self.depths[self.open.pop()].pop()
        while self.blocks and self.blocks[-1] >= depth:
            self.blocks.pop()
        while self.regions[-1][0] >= depth:
            self.regions.pop()

    def handle_data(self, data: str) -> None:
        if not self.dropped_at:
            self.parts.append(data)


def content_lines(ratios: np.ndarray, width: float) -> np.ndarray:
    """Lines whose Gaussian-smoothed ratio reaches half the mean of all lines."""
    reach = np.arange(-int(3 * width), int(3 * width) + 1)
    weights = np.exp(-0.5 * (reach / width) ** 2)
    smooth = np.convolve(ratios, weights, "full")[len(reach) // 2 :][: len(ratios)]
    smooth /= np.convolve(np.ones(len(ratios)), weights, "full")[len(reach) // 2 :][: len(ratios)]
    return smooth >= smooth.mean() / 2


def content_region(weights: np.ndarray, parents: list[int], whole: set[int], share: float) -> np.ndarray:
    """Which regions make up the smallest one with ``share`` of the weight, itself and all inside it.

    ``weights`` are those of the regions' own lines. Regions in ``whole`` are not divided further.
    """
    total = weights.copy()
    for region in range(len(parents) - 1, 0, -1):  # parents come before what is inside them
        total[parents[region]] += total[region]
    chosen = 0
    for region in range(1, len(parents)):
        if parents[region] == chosen and chosen not in whole and total[region] >= share * total[0]:
            chosen = region
    inside = np.zeros(len(parents), bool)
    inside[chosen] = True
    for region in range(chosen + 1, len(parents)):
        inside[region] = inside[parents[region]]
    return inside


def main_text(html: str | None, width: float = 1.5, share: float = 0.9) -> str:
    """The page's main text, one line per block; empty if there is none."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    ratios = np.array([len(text) / (1 + tags) for text, tags, _ in parser.lines])
    content = content_lines(ratios, width)
    regions = np.array([region for _, _, region in parser.lines])
    weights = np.bincount(regions[content], ratios[content], len(parser.parents))
    kept = content_region(weights, parser.parents, parser.whole, share)
    return "\n".join(text for text, _, region in parser.lines if kept[region])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored. White space inside a block becomes one space and blocks are
    joined by a line break. Null and empty pages, and pages without
    content, give an empty text; malformed markup is read as far as it goes.
    """
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")

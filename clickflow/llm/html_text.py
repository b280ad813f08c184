"""Main text of web pages by text-to-tag ratio.

The parser's events are read as a stream.  A page becomes a list of lines, one
per block of running text, each with the characters of text and the number of
tags met in it and the elements that enclose it.  The ratio of text to tags,
smoothed over neighbouring lines by a Gaussian, separates into two clusters; the
lines of the upper one vote for the elements that enclose them.  The content
region is the innermost article that holds nearly all of that text, or else the
innermost container that holds all of it.  Short lines are taken with the lines
around them: those of the region, of other articles, headings, and lines directly
beside the region, such as an introduction; but not those of a container of
little text per tag without any line of the upper cluster, such as a menu, a notice
or an advert, whatever it is called.  Elements that seldom hold article text are left out by name too, unless
they enclose an article or, on a page that marks none, most of the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that show nothing and do not end the line around them.
SILENT = frozenset("noscript script style svg template".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no text of the page itself.
HIDDEN = SILENT | frozenset("iframe option select textarea title".split())
#: Elements that hold no article text, unless they are wrapped around it.
ASIDE = frozenset("aside button dialog footer form head header menu nav object".split())
#: Whole names in class, id or role that say the same of any element.
ASIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer header menu nav navbar navigation newsletter notice popup promo related "
                        "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget "
                        "complementary contentinfo search "
                        "comment-body comment-list comment-respond comments-area cookie-banner cookie-notice "
                        "main-navigation nav-menu related-posts share-buttons site-footer site-header skip-link "
                        "social-links widget-area".split())
#: The same for elements that are an article themselves.
ASIDE_ARTICLES = frozenset("ad ads comment comment-body comments promo related replies sponsored".split())
#: A start tag of the key ends an open element of these names, up to the elements that contain them.
ENDS = {"p": ("p",), "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
        "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}
HOLDS = frozenset("article aside blockquote body div dl footer form header html main nav ol section table ul".split())
#: Containers whose short lines belong to the text around them, unless all of them are links.
LISTS = frozenset("blockquote dl ol table ul".split())
_SPACE = re.compile(r"\s+")
#: How a copyright notice begins; it is never taken for running text.
_RIGHTS = re.compile(r"(?:©|\(c\) |copyright\b)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Width of the smoothing, and the share of the chosen lines' text that an article must hold to be the region.
SIGMA, HELD = 1.5, 0.9
#: Characters per tag of plain running text; more do not count, so that one long paragraph does not outweigh the others.
FULL = 40


class Lines(HTMLParser):
    """Collects (text, tags, enclosing containers, whether a heading) for each line of a page.

    ``lists`` has the containers named in ``LISTS``, ``linked`` the characters of links in each line.

    Elements are numbered in page order; those in ``kept`` are not left out by name.
    """

    def __init__(self, kept: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.kept = kept
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        #: Elements article and main, and of these the articles.
        self.articles, self.stories = set(), set()
        #: Number of the outermost hidden element that is open.
        self.hidden = 0
        #: Characters and articles met so far, and for elements left out by name those inside them.
        self.met = np.zeros(2, np.int64)
        self.asides: dict[int, np.ndarray] = {}
        self.lines: list[tuple[str, int, tuple[int, ...], bool]] = []
        self.lists: set[int] = set()
        self.linked: list[int] = []
        self.parts: list[str] = []
        self.tags = self.count = self.links = 0

    def end_line(self, tag: str) -> None:
        """A start or end tag of a block ends the text before it."""
        self.tags = 0 if tag in ("html", "head", "body") else self.tags + (not self.open[-1][2])
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE or tag in SILENT:
            return
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append((text, self.tags, tuple(n for name, n, _ in self.open if name in HOLDS or not n),
                               any(name in HEADINGS for name, _, _ in self.open)))
            self.linked.append(self.links)
            self.tags = 0
        self.parts, self.links = [], 0

    def close_from(self, place: int) -> None:
        """Close the open element at ``place`` and all inside it."""
        for _, number, _ in self.open[place:]:
            if number in self.asides:
                self.asides[number] = self.met - self.asides[number]
            if number == self.hidden:
                self.hidden = 0
        del self.open[place:]

    def wrappers(self) -> frozenset[int]:
        """Elements left out by name that hold an article or, where there is none, most of the text."""
        self.close_from(1)
        text, articles = self.met
        return frozenset(n for n, (own, held) in self.asides.items() if held or not articles and 2 * own > text)

    def close_open(self, names: tuple[str, ...]) -> None:
        """Close the last open element of ``names``, but none that holds the nearest container."""
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] in names:
                self.close_from(place)
                return
            if self.open[place][0] in HOLDS:
                return

    def is_aside(self, tag, attrs) -> bool:
        words = {w for name, value in attrs if name in ("class", "id", "role") for w in (value or "").lower().split()}
        if tag in ("html", "body", "main"):
            return False
        if tag == "article":
            return not words.isdisjoint(ASIDE_ARTICLES)
        # An article's own header has its title.
        heading = any(number in self.articles for _, number, _ in self.open) and "header"
        return tag in ASIDE and tag != heading or not (words - {heading}).isdisjoint(ASIDE_WORDS)

    def handle_starttag(self, tag, attrs):
        self.end_line(tag)
        if tag in EMPTY:
            return
        if tag not in INLINE and tag not in SILENT:
            self.close_open(ENDS.get(tag, ("p",)))
        self.count += 1
        aside = self.open[-1][2]
        if self.hidden:
            pass
        elif tag in HIDDEN:
            self.hidden, aside = self.count, True
        elif self.is_aside(tag, attrs):
            if self.count not in self.kept:
                self.asides[self.count], aside = self.met.copy(), True
        elif tag in ("article", "main"):
            self.met[1] += 1
            if not aside:
                self.articles.add(self.count)
                if tag == "article":
                    self.stories.add(self.count)
        if tag in LISTS:
            self.lists.add(self.count)
        self.open.append((tag, self.count, aside))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.end_line(tag)
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                self.close_from(place)
                return
            if tag not in HOLDS and self.open[place][0] in HOLDS:
                return

    def handle_data(self, data):
        if not self.hidden:
            self.met[0] += len(data.strip())
        if not self.open[-1][2]:
            self.parts.append(data)
            if any(name == "a" for name, _, _ in self.open):
                self.links += len(data.strip())


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Whether each line is in the upper of two clusters of the smoothed ratio."""
    reach = np.arange(-4, 5)
    weights = np.exp(-(reach / SIGMA) ** 2 / 2)
    level = np.convolve(np.pad(ratios, 4), weights, "valid")
    level /= np.convolve(np.pad(np.ones(len(ratios)), 4), weights, "valid")
    limit = level.mean()
    for _ in range(20):
        upper = level >= limit
        if upper.all():
            break
        new = (level[upper].mean() + level[~upper].mean()) / 2
        if new == limit:
            break
        limit = new
    return level >= limit


def page_lines(html: str, kept: frozenset[int] = frozenset()) -> Lines:
    """The lines of a page; it is read again if an element left out by name encloses its text."""
    parser = Lines(kept)
    parser.feed(html)
    parser.close()
    parser.end_line("html")
    wrappers = parser.wrappers()
    return page_lines(html, kept | wrappers) if wrappers else parser


def main_text(html: str | None) -> str:
    """Blocks of the content region in page order, two line feeds between them."""
    parser = page_lines(html or "")
    lines = parser.lines
    if not lines:
        return ""
    chosen = content_lines(np.array([min(len(text) / max(tags, 1), FULL) for text, tags, _, _ in lines]))
    notices = [bool(_RIGHTS.match(text)) for text, _, _, _ in lines]
    chosen &= ~np.array(notices)
    size, count, plain, spare, titled = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(int), set()
    for (text, tags, path, heading), take, linked, notice in zip(lines, chosen, parser.linked, notices):
        for number in path:
            size[number] += len(text) * bool(take)
            count[number] += 1
            spare[number] += (not notice) * len(text) - FULL / 2 * tags
            plain[number] += 2 * linked < len(text)
            if heading:
                titled.add(number)
    # Containers that hold most of the text enclose each other; the last one opened is the innermost.
    region = max([number for number in parser.articles if size[number] >= HELD * size[0]]
                 or [number for number in size if size[number] == size[0] and count[number] > 1] or [0])
    around = next(set(path[:path.index(region)]) for _, _, path, _ in lines if region in path)
    poor = {number for number in count if not size[number] and spare[number] < 0 and number not in titled
            and number not in parser.stories and not (number in parser.lists and plain[number])}
    return "\n\n".join(text for (text, _, path, heading), take in zip(lines, chosen)
                       if take or heading or poor.isdisjoint(path) and (
                           region in path or path[-1] in around or not parser.stories.isdisjoint(path)))


def extracted(html: Column | str) -> Column:
    """The main text of each page; empty for null, empty and textless pages."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())
    return extract(html)

"""Extract the main text of web pages by the ratio of text to tags.

A streaming parser turns a page into lines, one for each block of text, and
counts the tags met on the way to each.  Articles have long lines with few
tags, menus the reverse.  The ratio of text to tags, smoothed over
neighbouring lines with a Gaussian, is split at a threshold into content and
the rest.  A region of the page (an article, or else the lines of one parent
element) is kept whole if any of its lines is content, so an article keeps its
short paragraphs.  Elements that never hold content (menus, footers, forms,
scripts, adverts, comments) are left out beforehand, but not a form or an
element with such a name that is wrapped around the page's article.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from streamtally.llm.common import annotate

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split())
# Elements whose text is never part of an article.
LEFT_OUT = frozenset(
    "aside button canvas dialog embed footer form head iframe input map menu nav noscript object option script select"
    " style svg template textarea title".split())
# Elements that can stand in a page's head; any other one ends it, as text does.
IN_HEAD = frozenset("base link meta noscript object script style template title".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# First or last words of a class or id that mark such an element.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus"
    " footer gdpr menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply respond"
    " share sharing sidebar signup social sponsor sponsored subscribe widget".split())
WORD = re.compile(r"[A-Za-z][a-z]*")
CONTENT = ("article", "main")
# Elements that are one block of text within their parent.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption".split())
# Weights with which the lines up to REACH away lend each other their ratio.
REACH, SPREAD = 2, 0.7
KERNEL = [math.exp(-(i / SPREAD) ** 2 / 2) for i in range(-REACH, REACH + 1)]


class _Lines(HTMLParser):
    """Collects ``(text, tags, region)`` for each block of a page: its text, the
    tags since the last one, and the number of the outermost article or main
    element that holds it, or else of the block's parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self._open: list[tuple[str, bool, int, tuple[int, ...]]] = []
        # Blocks as text with the doubtful elements around it, tags and region;
        # doubtful ones are left out unless they turn out to hold the article.
        self._blocks: list[tuple[list[tuple[str, tuple[int, ...]]], int, int]] = []
        self._doubtful: tuple[int, ...] = ()
        self._doubts = 0
        self._holders: set[int] = set()
        self._found = False
        self._hidden = self._inside = self._tags = self._region = self._regions = 0
        self._text: list[tuple[str, tuple[int, ...]]] = []

    def _break(self) -> None:
        if self._text:
            self._blocks.append((self._text, self._tags, self._region))
            self._text, self._tags = [], 0

    def _leaves_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT and tag != "form" or tag == "header" and not self._inside:
            return True
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
                return True
            if name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True
        return False

    @staticmethod
    def _is_doubtful(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", *CONTENT):
            return False
        names = (name for key, value in attrs if key in ("class", "id") and value for name in value.split())
        return tag == "form" or any(
            word.lower() in MARKS for words in map(WORD.findall, names) if words for word in (words[0], words[-1]))

    def _end_head(self) -> None:
        """A page may leave out the end tag of its head."""
        if self._open and self._open[-1][0] == "head":
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self._break()
        self._tags += 1
        if tag in VOID:
            return
        if tag in ("p", "li", "option", "tr", "td", "th", "dt", "dd"):
            self._close_sibling(tag)
        out = self._leaves_out(tag, attrs)
        self._open.append((tag, out, self._region, self._doubtful))
        self._hidden += out
        if self._is_doubtful(tag, attrs):
            self._doubts += 1
            self._doubtful = (*self._doubtful, self._doubts)
        # Articles after the first one may be comments or teasers.
        if tag in CONTENT and not self._hidden and (tag == "main" or not self._found):
            self._holders.update(self._doubtful)
            self._found = True
        if tag in CONTENT or not self._inside and tag not in INLINE and tag not in BLOCKS:
            if not self._inside:
                self._regions += 1
                self._region = self._regions
            self._inside += tag in CONTENT

    def _close_sibling(self, tag: str) -> None:
        """Such an element ends where the next one of its kind begins."""
        if self._open and self._open[-1][0] == tag:
            self._pop()

    def _pop(self) -> str:
        tag, out, self._region, self._doubtful = self._open.pop()
        self._hidden -= out
        self._inside -= tag in CONTENT
        return tag

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self._open:
            self._pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        self._tags += 1
        # An end tag closes what was left open inside; one without a start is ignored.
        if any(name == tag for name, *_ in self._open):
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if not self._hidden:
            self._text.append((data, self._doubtful))

    def close(self) -> None:
        super().close()
        self._break()
        tags = 0
        for parts, before, region in self._blocks:
            tags += before
            line = " ".join("".join(text for text, around in parts if self._holders.issuperset(around)).split())
            if line:
                self.lines.append((line, tags, region))
                tags = 0


def main_text(html: str) -> str:
    """The blocks of the content regions in page order, joined by a space."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = parser.lines
    if not lines:
        return ""
    above = content_lines([(len(text), tags) for text, tags, _ in lines])
    regions = {region for (*_, region), kept in zip(lines, above) if kept}
    return " ".join(text for text, _, region in lines if region in regions)


def content_lines(lines: list[tuple[int, int]]) -> list[bool]:
    """Which lines, given as ``(characters, tags)``, belong to content.

    The ratios are smoothed and split into two clusters; the threshold is
    where both cluster means are equally far.
    """
    level = [math.log1p(x) for x in smoothed([size / max(1, tags) for size, tags in lines])]
    limit = sum(level) / len(level)
    while True:
        high, low = [x for x in level if x >= limit], [x for x in level if x < limit]
        if not low:
            break
        gap = sum(high) / len(high) - sum(low) / len(low)
        moved = sum(low) / len(low) + gap / 2
        # The threshold settles once it stays between the same two lines.
        if min(high) >= moved > max(low):
            break
        limit = moved
    # Clusters less than a factor of two apart are one.
    return [not low or gap < math.log(2) or x >= limit for x in level]


def smoothed(ratio: list[float]) -> list[float]:
    """Gaussian means over the lines within :data:`REACH` of each."""
    out = []
    for at in range(len(ratio)):
        total = weights = 0.0
        for weight, x in zip(KERNEL[max(0, REACH - at):], ratio[max(0, at - REACH):at + REACH + 1]):
            total += weight * x
            weights += weight
        out.append(total / weights)
    return out


def _extract(pages: list[bytes | None]) -> list[str]:
    return [main_text((page or b"").decode(errors="replace")) for page in pages]


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The main text of every page: ``row`` (a struct of the columns in
    ``keep``, or all) and ``text``.

    Null and empty pages, and pages without content, give an empty text.
    Broken markup is read as far as it goes; nothing is cut off.  Invalid
    UTF-8 becomes U+FFFD.
    """
    return annotate(pages, html, _extract, StringType(), keep).withColumnRenamed("result", "text")

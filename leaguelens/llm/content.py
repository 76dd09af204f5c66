"""Main text of web pages from the ratio of text to tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.storage import prepare

#: Elements whose text is never part of an article.
DROPPED = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video "
    "nav footer aside form button select textarea menu dialog".split()
)
#: Words in a class, id or role that mark the same, but for "has-sidebar" and the like.
DROPPED_MARKS = re.compile(
    r"(?:^|[\s_]|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|popup|modal|"
    r"nav\w*|menu|breadcrumbs?|header|masthead|footer|sidebar|widget|related|share|social|comments?|replies|"
    r"complementary|contentinfo|search)(?:$|[\s_-])", re.I,
)
UNFINISHED_TAG = re.compile(r"</?[a-zA-Z!]")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that may stay open in the head; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split()
)
_CELLS, _ROW_GROUPS = ("td", "th"), ("thead", "tbody", "tfoot", "caption", "colgroup")
#: Elements that a start tag ends without an end tag, and the elements beyond which it ends none.
IMPLIED_ENDS = {
    **{tag: (("p",), ("button", "td", "th", "caption", "object", "table")) for tag in ENDS_PARAGRAPH},
    "li": (("li", "p"), ("ul", "ol", "menu", "table")),
    **{tag: (("dt", "dd", "p"), ("dl", "table")) for tag in ("dt", "dd")},
    **{tag: (_CELLS, ("table",)) for tag in _CELLS},
    "tr": ((*_CELLS, "tr", "caption", "colgroup"), ("table",)),
    **{tag: ((*_CELLS, "tr", *_ROW_GROUPS), ("table",)) for tag in _ROW_GROUPS},
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",)),
}
#: Elements that hold the article itself; their classes tell what else the page has, as in "has-sidebar".
UNMARKED = frozenset("html body main article".split())
#: Elements that make up a region of their own; an article or main element holds all of its parts.
REGIONS = frozenset("body section div td".split())
WHOLE_REGIONS = frozenset(("article", "main"))


@dataclass
class Line:
    """One block of text: its text, the tags within and around it, and its region of the page."""

    text: str
    tags: int
    region: int
    whole: bool
    doubtful: bool


class _Open(NamedTuple):
    """An open element: whether its text is dropped for its own or an outer element's kind, or for
    their class words; its region, whether that is an article, and whether class words surround the article."""

    tag: str
    dropped: bool = False
    marked: bool = False
    region: int = 0
    whole: bool = False
    doubtful: bool = False


class _Lines(HTMLParser):
    """Turns parser events into lines; nothing but open elements and lines is kept."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.regions = 0
        self.open = [_Open("")]
        self.names: Counter[str] = Counter()

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            inner = self.open[-1]
            self.lines.append(Line(text, self.tags, inner.region, inner.whole, inner.doubtful))
            self.tags = 0
        self.parts.clear()

    def _close(self, position: int) -> None:
        """Close the open element at ``position`` and all within it."""
        for element in self.open[position:]:
            self.names[element.tag] -= 1
        del self.open[position:]

    def _end_implied(self, tag: str) -> None:
        """Close what browsers close when this start tag comes without the end tags before it."""
        if self.names["head"] and tag not in IN_HEAD:
            self._close(next(k for k, element in enumerate(self.open) if element.tag == "head"))
        ended, within = IMPLIED_ENDS.get(tag, ((), ()))
        if not any(self.names[name] for name in ended):
            return
        outermost = None
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in within:
                break
            if self.open[k].tag in ended:
                outermost = k
        if outermost:
            self._close(outermost)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        self._end_implied(tag)
        if tag in VOID:
            return
        outer = self.open[-1]
        words = "" if tag in UNMARKED else " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        dropped = outer.dropped or tag in DROPPED or tag == "header" and not outer.whole
        marked = outer.marked or bool(words and DROPPED_MARKS.search(words))
        inner = outer._replace(tag=tag, dropped=dropped, marked=marked)
        if not outer.whole and (tag in REGIONS or tag in WHOLE_REGIONS):
            self.regions += 1
            inner = inner._replace(region=self.regions, whole=tag in WHOLE_REGIONS)
            if inner.whole and marked:
                inner = inner._replace(marked=False, doubtful=True)
        self.open.append(inner)
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.tags += 1
        while self.names[tag]:
            closed = self.open.pop().tag
            self.names[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not (self.open[-1].dropped or self.open[-1].marked):
            self.parts.append(data)


def _without_doubtful(lines: list[Line]) -> list[Line]:
    """Leave out articles within elements with class words such as "comments", unless they are the page's article.

    They are where no other article is there and the rest of the page holds less text.
    """
    clear = [x for x in lines if not x.doubtful]
    rest = sum(len(x.text) for x in clear)
    if any(x.whole for x in clear) or rest >= sum(len(x.text) for x in lines) - rest:
        return clear
    return lines


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines; the ends count as continued."""
    reach = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The blocks of the regions whose lines are dense in text, joined by blank lines.

    Parser events give lines of text with the number of tags around them.  The
    ratios of text to tags are smoothed; lines above their standard deviation,
    or the densest one, are content, and every region of the page that holds a
    content line counts whole, so short paragraphs and headings stay.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    if UNFINISHED_TAG.match(parser.rawdata):  # the page was cut within a tag
        parser.rawdata = ""
    parser.close()
    parser.flush()
    lines = _without_doubtful(parser.lines)
    if not lines:
        return ""
    ratios = smoothed(np.array([len(x.text) / max(x.tags, 1) for x in lines]), sigma)
    threshold = min(ratios.std(), ratios.max()) if len(lines) > 1 else 0.0
    kept = {x.region for x, ratio in zip(lines, ratios, strict=True) if ratio >= threshold}
    return "\n\n".join(x.text for x in lines if x.region in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``pages``, from its whole ``html``.

    A NULL or empty page, or one without any text outside menus, adverts and
    the like, has an empty text.  Repeated rows get equal results.  Elements
    whose end tag may be left out end where browsers end them; other unclosed
    elements end with the one around them, and stray end tags are ignored.  Other columns are ignored.
    """
    prepare(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

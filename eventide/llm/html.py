"""Visible text of web pages, laid out as a browser would show it.

A tree builder reads the markup, closes elements that authors leave open (a new
paragraph, list item, row or cell ends the previous one) and drops what is not
shown: heads, scripts, hidden elements.  The renderer then writes blocks on lines
of their own with an empty line around paragraphs, headings, lists and tables,
marks list items, keeps preformatted text, and pads table cells into columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Generator, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package_code

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_SHOWN = frozenset("head script style template noscript title meta link object iframe datalist".split())
# Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog dir div dt figcaption footer form header hgroup "
    "html legend li main menu nav option section summary tbody td tfoot th thead tr".split())
# Element -> open elements that it ends, up to the nearest of the barriers.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "tr": ("tr", "td", "th", "caption"), "td": ("td", "th"), "th": ("td", "th"),
    "tbody": ("tr", "td", "th", "tbody", "thead", "tfoot", "caption"),
    "thead": ("tr", "td", "th", "tbody", "thead", "tfoot", "caption"),
    "tfoot": ("tr", "td", "th", "tbody", "thead", "tfoot", "caption"),
    "body": ("head",),
}
BARRIERS = {"li": ("ul", "ol", "menu", "dir"), "dt": ("dl",), "dd": ("dl",), "option": ("select", "datalist")}
# Items inside more lists than this keep their marks but are not indented further.
INDENTED_LISTS = 50
# A cell wider than this does not widen its column: the cells after it go to the next
# line, under their own columns.
WIDEST_CELL = 60

_SPACE = re.compile(r"[ \t\n\r\f]+")
_HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.IGNORECASE)


class Element:
    __slots__ = ("tag", "shown", "first", "spans", "children")

    def __init__(self, tag: str, shown: bool = True, first: int = 1, spans: tuple[int, int] = (1, 1)):
        self.tag, self.shown, self.first, self.spans = tag, shown, first, spans
        self.children: list[Element | str] = []


def _is_shown(tag: str, attributes: dict[str, str | None]) -> bool:
    return not (tag in NOT_SHOWN or "hidden" in attributes or _HIDING.search(attributes.get("style") or "")
                or (tag == "input" and (attributes.get("type") or "").lower() == "hidden"))


def _span(attributes: dict[str, str | None], name: str) -> int:
    """Columns or rows a cell spans, up to 1000 as in browsers."""
    given = (attributes.get(name) or "").strip()
    return min(1000, max(1, int(given))) if re.fullmatch(r"[0-9]{1,9}", given) else 1


_COMMENT_END = re.compile(r"-->|(?<!<!)--!>")


class TreeBuilder(HTMLParser):
    """Builds the tree of one page; ``root`` holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        # Places in ``open`` of each tag, and of all blocks under "".
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def _last(self, *tags: str) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _end_from(self, at: int) -> None:
        for element in self.open[at:]:
            self.places[element.tag].pop()
            if element.tag in BLOCKS:
                self.places[""].pop()
        del self.open[at:]

    def _close(self, tags: tuple[str, ...], barriers: tuple[str, ...]) -> None:
        """Ends the outermost open element among ``tags`` above the last barrier."""
        barrier, found = self._last(*barriers), []
        for places in (self.places[t] for t in tags):
            found += places[(first := bisect_right(places, barrier)):first + 1]
        if found:
            self._end_from(min(found))

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag in BLOCKS:
            self._close(("p",), ("td", "th", "table", "button", "li"))
        if tag in ENDS:
            self._close(ENDS[tag], BARRIERS.get(tag, ("table",)))
        attributes = dict(attrs)
        start = attributes.get("start") or ""
        element = Element(tag, _is_shown(tag, attributes), int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1,
                          (_span(attributes, "colspan"), _span(attributes, "rowspan")) if tag in ("td", "th") else (1, 1))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            if tag in BLOCKS:
                self.places[""].append(len(self.open))
            self.open.append(element)

    # Comments, declarations and sections of any kind are skipped as browsers do: to
    # their end, or that of the page.
    def parse_comment(self, i, report=1):
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i):
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    parse_pi = parse_html_declaration

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.handle_starttag("br", [])
        self._close_last(tag)

    def _close_last(self, tag: str) -> None:
        at = self._last(tag)
        # An inline element does not end the blocks opened inside it, and nothing
        # ends a table from within.
        if at and at >= self._last("table" if tag in BLOCKS else ""):
            self._end_from(at)

    def handle_data(self, data):
        self.open[-1].children.append(data)


class Page:
    """Lines of text; white space collapses and gaps between blocks merge."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if text.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        if text:
            self._open_gap()
            self.line.append(text)

    def _open_gap(self) -> None:
        if self.gap > 1 and self.lines:
            self.lines.append("")
        self.gap = 0

    def new_line(self, gap: int = 1) -> None:
        """Ends the line, if one has begun; ``gap`` 2 asks for an empty line."""
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.gap = max(self.gap, gap)

    def block(self, lines: list[str]) -> None:
        if lines:
            self.new_line()
            self._open_gap()
            self.lines.extend(lines)
            self.gap = 1


# A step of rendering yields the steps whose results it needs, so that pages may
# nest deeper than Python's calls.
Step = Generator["Step", object, object]


def _run(step: Step):
    """The result of a step."""
    waiting, result = [step], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


def _lines(element: Element, lists: int = 0) -> Step:
    page = Page()
    yield _write(element, page, lists)
    page.new_line()
    return page.lines


def _write(element: Element, page: Page, lists: int) -> Step:
    """Writes what ``element`` holds; it stands inside ``lists`` list items."""
    number = element.first
    for child in element.children:
        if isinstance(child, str):
            page.text(child)
        elif not child.shown:
            continue
        elif child.tag == "br":
            if page.line:
                page.new_line()
            elif page.lines:
                page.gap = max(page.gap, 2)
        elif child.tag == "pre":
            page.new_line(2)
            page.block(_plain(child).strip("\n").split("\n"))
            page.new_line(2)
        elif child.tag == "table":
            page.new_line(2)
            page.block((yield _table(child, lists)))
            page.new_line(2)
        elif child.tag == "li":
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            if lists >= INDENTED_LISTS:
                page.new_line()
                page.text(mark)
                yield _write(child, page, lists)
                page.new_line()
                continue
            inner = yield _lines(child, lists + 1)
            page.block([(mark if i == 0 else " " * len(mark) if line else "") + line for i, line in enumerate(inner)])
        elif child.tag in BLOCKS:
            nested = child.tag in ("ul", "ol") and element.tag == "li"
            page.new_line(2 if child.tag in SPACED and not nested else 1)
            yield _write(child, page, lists)
            page.new_line(2 if child.tag in SPACED and not nested else 1)
        else:
            yield _write(child, page, lists)


def _plain(element: Element) -> str:
    out, waiting = [], element.children[::-1]
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            out.append(child)
        elif child.shown:
            waiting.extend(["\n"] if child.tag == "br" else reversed(child.children))
    return "".join(out)


def _table(table: Element, lists: int) -> Step:
    """Rows as lines with aligned cells.  A cell's own lines are joined; whatever
    stands outside of rows comes before them."""
    before, rows = Page(), []

    def collect(element: Element) -> Step:
        for child in element.children:
            if isinstance(child, str):
                before.text(child)
            elif not child.shown:
                continue
            elif child.tag == "tr" or child.tag in ("td", "th"):
                cells = [child] if child.tag != "tr" else child.children
                row = []
                for cell in cells:
                    if isinstance(cell, str):
                        row.extend((1, 1, text) for text in filter(None, [cell.strip()]))
                    elif cell.shown:
                        row.append((*cell.spans, " ".join(filter(None, (yield _lines(cell, lists))))))
                if child.tag == "tr" or not rows:
                    rows.append(row)
                else:
                    rows[-1].extend(row)
            elif child.tag in ("tbody", "thead", "tfoot"):
                yield collect(child)
            else:
                before.block((yield _lines(child, lists)))

    yield collect(table)
    before.new_line()
    return before.lines + _aligned(rows)


def _aligned(rows: list[list[tuple[int, int, str]]]) -> list[str]:
    """Lines for rows of cells (columns spanned, rows spanned, text).  Every cell
    begins where its column does."""
    placed, held, widths = [], {}, {}
    for row in rows:
        at, cells, below = 0, [], {c: n - 1 for c, n in held.items() if n > 1}
        for columns, down, text in row:
            while at in held:
                at += 1
            if text:
                cells.append((at, text))
            if columns == 1 and 0 < len(text) <= WIDEST_CELL:
                widths[at] = max(widths.get(at, 0), len(text))
            if down > 1:
                below.update(dict.fromkeys(range(at, at + columns), down - 1))
            at += columns
        held = below
        placed.append(cells)
    columns = sorted(widths)
    starts = [0, *accumulate(widths[c] + 2 for c in columns)]
    lines = []
    for cells in filter(None, placed):
        line = ""
        for at, text in cells:
            start = starts[bisect_left(columns, at)]
            if line and len(line) + 2 > start:
                lines.append(line)
                line = ""
            line = line.ljust(start) + text
        lines.append(line)
    return lines


def visible_text(html: str) -> str:
    """The page's visible text."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_run(_lines(builder.root)))


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` with ``html`` replaced by the visible ``text``; a
    column already named ``text`` is replaced.  A null page has empty text."""
    ship_package_code()

    @F.pandas_udf("string")
    def shown(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([visible_text(p) if p else "" for p in pages], dtype="object")

    return pages.withColumn("text", shown(F.col("html"))).drop("html")

"""Visible text of web pages, laid out as a browser would: blocks, lists and aligned tables.

A tree builder closes and opens the tags that HTML lets authors leave out.  The renderer walks the
resulting elements with a stack of its own, so that nesting may be of any depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript title iframe object audio video canvas svg datalist".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set("""address article aside body center dd details dialog div dt fieldset figcaption footer form header
    html legend li main menu nav option search section summary tr td th thead tbody tfoot caption""".split())

# An opening tag ends the open elements on the left, up to the nearest of those on the right.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
}
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "thead", "tbody", "tfoot", "caption", "option", "html", "body"}
IN_HEAD = set("base link meta noscript script style template title".split())
SCOPES = {"table", "td", "th", "caption", "button", "object", "html"}
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)

# Browsers take no larger spans.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

# Longer lines of a table cell are wrapped, so that one long cell does not pad all others.
COLUMN_WIDTH = 80


class TreeBuilder(HTMLParser):
    """Turns markup into balanced events: (start, tag, hidden, visibility, spans), (text, data) and (end, tag).

    `places` tells where each tag's open elements stand, so that no search goes through all open elements.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.events: list[tuple] = []

    def nearest(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def end_through(self, tags: set[str], stops: set[str]) -> None:
        stop = self.nearest(stops)
        while (at := self.nearest(tags)) > stop:
            self.close_to(at)
            if not tags & {"tr", "thead"}:
                return

    def close_to(self, i: int) -> None:
        while len(self.open) > i:
            tag = self.open.pop()
            self.places[tag].pop()
            self.events.append(("end", tag))

    def end_head(self) -> None:
        if self.open[-1:] == ["head"]:
            self.close_to(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.end_head()
        if tag in IMPLIED_ENDS:
            self.end_through(*IMPLIED_ENDS[tag])
        if tag in ENDS_PARAGRAPH:
            self.end_through({"p"}, SCOPES)
        found = dict(attrs)
        style = found.get("style") or ""
        hidden = tag in HIDDEN or "hidden" in found or bool(NOT_SHOWN.search(style))
        visibility = VISIBILITY.search(style)
        spans = (span(found.get("colspan"), MOST_COLUMNS), span(found.get("rowspan"), MOST_ROWS)) if tag in ("td", "th") else None
        self.events.append(("start", tag, hidden, visibility and visibility[1].lower() == "visible", spans))
        if tag in VOID:
            self.events.append(("end", tag))
        else:
            self.places[tag].append(len(self.open))
            self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        at = self.nearest({tag})
        if at >= 0 and (tag in ("table", "body", "html") or at > self.nearest({"table"})):
            self.close_to(at)

    def handle_data(self, data):
        if data.strip(" \t\n\r\f"):
            self.end_head()
        self.events.append(("text", data))


def span(value: str | None, most: int) -> int:
    found = re.match(r"\s*(\d{1,6})", value or "", re.ASCII)
    return min(max(int(found[1]), 1), most) if found else 1


class Layout:
    """Lines of one flow of text: the page's, or a table cell's."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False
        self.prefix = ""

    def add(self, text: str, verbatim: bool = False) -> None:
        if not verbatim:
            text = re.sub(r"[ \t\n\r\f]+", " ", text)
            if not self.line or self.line[-1][-1] in (" ", "\n"):
                text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, spaced: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        if line:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(self.prefix + line)
            self.prefix = " " * len(self.prefix)
            self.blank = False
        self.line = []
        self.blank |= spaced

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


class Table:
    """Cells of a table's rows, each at its column, with the columns that it spans."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, list[str]]]] = []
        self.taken: dict[int, int] = {}  # per column, the row up to which a cell above reaches

    def add(self, text: str, columns: int, rows: int) -> None:
        """Put a cell in the last row's first free column."""
        row, at = len(self.rows) - 1, 0
        if self.rows[-1]:
            at = self.rows[-1][-1][0] + self.rows[-1][-1][1]
        while self.taken.get(at, 0) > row:
            at += 1
        lines = [part for line in text.split("\n") for part in wrapped(line)]
        self.rows[-1].append((at, columns, lines))
        if rows > 1:
            self.taken.update((c, row + rows) for c in range(at, at + columns))

    def lines(self) -> list[str]:
        """Cells begin where their column does; a cell of several lines makes its row as high."""
        rows = [r for r in self.rows if any(any(cell) for _, _, cell in r)]
        widths: dict[int, int] = defaultdict(int)
        for several in (False, True):  # a cell of several columns widens its last one only if they are too narrow for it
            for at, columns, cell in (c for r in rows for c in r if (c[1] > 1) == several):
                free = sum(widths[c] + 2 for c in range(at, at + columns - 1) if widths.get(c))
                widths[at + columns - 1] = max(widths[at + columns - 1], max(map(len, cell)) - free)
        starts, start = {}, 0
        for c in range(max(widths, default=-1) + 1):
            starts[c] = start
            start += widths[c] + 2 if widths[c] else 0
        found = []
        for row in rows:
            for k in range(max(len(cell) for _, _, cell in row)):
                line = ""
                for at, _, cell in row:
                    if k < len(cell) and cell[k]:
                        line = line.ljust(starts[at]) + cell[k]
                found.append(line.rstrip())
        return found


def wrapped(line: str) -> list[str]:
    """Parts of at most COLUMN_WIDTH characters, cut at spaces where there are any."""
    parts = []
    start = 0
    while len(line) - start > COLUMN_WIDTH:
        cut = line.rfind(" ", start + 1, start + COLUMN_WIDTH + 1)
        end = cut if cut > 0 else start + COLUMN_WIDTH
        parts.append(line[start:end])
        start = end + (cut > 0)
    return [*parts, line[start:]]


def visible_text(html: str | None) -> str:
    """All text a reader sees, with blank lines between paragraphs, list marks, and tables in columns."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.close_to(0)
    flows, lists, tables, spans = [Layout()], [], [], []
    shown = [True]
    hidden = pre = 0
    for event in builder.events:
        kind, tag = event[:2]
        flow = flows[-1]
        if kind == "text":
            if not hidden and shown[-1]:
                flow.add(tag, pre > 0)
            continue
        start = kind == "start"
        if hidden or (start and event[2]):
            hidden += 1 if start else -1
            continue
        if start:
            shown.append(shown[-1] if event[3] is None else event[3])
        else:
            shown.pop()
        if tag == "br":
            if start:
                flow.add("\n", True) if pre else flow.end_line()
        elif tag == "table":
            flow.end_line(True)
            if start:
                tables.append(Table())
            else:
                for line in tables.pop().lines():
                    flow.add(line, True)
                    flow.end_line()
                flow.end_line(True)
        elif tag == "tr" and tables:
            if start:
                tables[-1].rows.append([])
        elif tag in ("td", "th") and tables:
            if start:
                flows.append(Layout())
                spans.append(event[4])
            else:
                if not tables[-1].rows:
                    tables[-1].rows.append([])
                tables[-1].add(flows.pop().text(), *spans.pop())
        elif tag in BLOCKS:
            flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and len(lists) > (0 if start else 1)))
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, 0, flow.prefix]) if start else lists.pop()
                if not start and not lists:
                    flow.prefix = ""
            elif tag == "li":
                if start:
                    of = lists[-1] if lists else ["ul", 0, ""]
                    of[1] += 1
                    flow.prefix = "  " * (len(lists) - 1) + (f"{of[1]}. " if of[0] == "ol" else "- ")
                else:
                    flow.prefix = ""
            elif tag == "pre":
                pre += 1 if start else -1
    return flows[0].text()


def render(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per row: id and text.  Null or empty markup gives an empty text; other columns are not read."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["id"], pa.array([visible_text(x.as_py()) for x in batch["html"]], pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return render(read_table(spark, data_dir, "pages"))

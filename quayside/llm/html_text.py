"""The visible text of web pages, laid out like the page.

Tags build a stack of open elements, with the end tags that HTML lets authors
leave out. Hidden elements are skipped. Blocks start new lines, list items
get their marks, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.page_styles import Styles, applies

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# A head shows nothing because of what stands in it. Other content ends it, even without an end tag.
NEVER_SHOWN = set("script style template noscript noframes iframe object audio video canvas svg datalist title".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
BLOCKS = PARAGRAPHS | set(
    "address article aside body dd details dialog div dt fieldset figcaption footer form header html legend li main "
    "nav option section summary caption".split()
)
# Elements that end when one of these starts, and the elements beyond which that does not reach.
ENDS = {
    "body": ({"head"}, {"template"}),
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **{part: ({"tr", "caption", "thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
SPACE = re.compile(r"[ \t\n\r\f]+")
# Cells wider than this are not padded, as tables that lay out whole pages have them.
WIDEST_PADDED = 60
CELL_GAP = "  "
# Browsers let a cell span no more columns.
MOST_COLUMNS = 1000
# Elements that start a new line even right after a list marker.
LISTS = {"ul", "ol", "li", "dl", "table"}


class Flow:
    """Text being laid out: finished lines, and the blank lines due before the next text."""

    def __init__(self):
        self.parts: list[str] = []
        self.due = 0
        self.fresh = True  # no text on the current line yet
        self.marked = False  # only a list marker on the current line yet

    def new_line(self, breaks: int = 1) -> None:
        if self.marked:
            return
        self.due = max(self.due, breaks)
        self.fresh = True

    def line_break(self) -> None:
        """End the line; a further break leaves a blank line."""
        self.marked = False
        self.new_line(min(self.due + 1, 2) if self.fresh else 1)

    def mark(self, text: str) -> None:
        """Start a list item, whose first block goes on in the same line."""
        self.marked = False
        self.verbatim(text)
        self.marked = True

    def add(self, text: str) -> None:
        if self.fresh:
            text = text.lstrip(" ")
            if not text:
                return
            if self.parts:
                self.parts.append("\n" * self.due)
        elif text[0] == " " and self.parts[-1].endswith(" "):
            text = text[1:]
        if text:
            self.parts.append(text)
            self.due, self.fresh, self.marked = 0, False, False

    def verbatim(self, text: str) -> None:
        if self.parts and self.fresh:
            self.parts.append("\n" * self.due)
        self.parts.append(text)
        self.due, self.fresh, self.marked = 0, False, False

    def text(self) -> str:
        return "\n".join(line.rstrip(" ") for line in "".join(self.parts).split("\n")).strip("\n ")


class PageText(HTMLParser):
    """Lays out the visible text of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.flows = [Flow()]
        self.tables: list[list[list[str]]] = []
        self.columns: list[int] = []
        self.lists: list[int | None] = []
        self.stack: list[tuple[str, bool]] = []
        self.open: Counter = Counter()
        self.hidden = 0
        self.styles = Styles()
        self.sheet_used = False

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ENDS:
            self._end_implied(*ENDS[tag])
        elif tag in BLOCKS and self.open["p"]:
            self._end_implied({"p"}, {"td", "th", "table", "button"})
        if tag == "br":
            self.flows[-1].line_break()
        if tag in VOID:
            if tag == "hr":
                self.flows[-1].new_line(2)
            return
        if tag == "style":
            self.sheet_used = not (self.open["noscript"] or self.open["template"]) and applies(dict(attributes).get("media") or "")
        hides = tag in NEVER_SHOWN or tag != "head" and self._is_hidden(tag, dict(attributes))
        self.stack.append((tag, hides))
        self.open[tag] += 1
        self.hidden += hides
        if self.hidden:
            return
        flow = self.flows[-1]
        if tag in LISTS:
            flow.marked = False
        if tag in BLOCKS:
            flow.new_line(2 if tag in PARAGRAPHS and not self.lists else 1)
        if tag in ("ul", "ol"):
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            flow.mark("  " * (len(self.lists) - 1) + (f"{number}. " if number else "- "))
            if number:
                self.lists[-1] += 1
        elif tag == "table":
            self.tables.append([])
            self.flows.append(Flow())
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.flows.append(Flow())
            columns = dict(attributes).get("colspan") or ""
            self.columns.append(min(int(columns), MOST_COLUMNS) if columns.isdecimal() and columns.isascii() else 1)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            self._end_implied({tag}, set() if tag == "table" else {"table"})

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1][0] == "style" and self.sheet_used:
            self.styles.read(data)
        if self.hidden:
            return
        if self.open["pre"] or self.open["textarea"]:
            self.flows[-1].verbatim(data)
        else:
            self.flows[-1].add(SPACE.sub(" ", data))

    def result(self) -> str:
        """The text of the whole page, after its last byte."""
        self.close()
        while self.stack:
            self._pop()
        return self.flows[0].text()

    def _is_hidden(self, tag: str, attributes: dict[str, str | None]) -> bool:
        return "hidden" in attributes or self.styles.hide(tag, attributes)

    def _end_implied(self, tags: set[str], beyond: set[str]) -> None:
        """Close the innermost open element of some tags, unless one of ``beyond`` is nearer."""
        if not any(self.open[tag] for tag in tags):
            return
        for depth in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[depth][0]
            if tag in tags:
                while len(self.stack) > depth:
                    self._pop()
                return
            if tag in beyond:
                return

    def _pop(self) -> None:
        tag, hides = self.stack.pop()
        self.open[tag] -= 1
        shown = not self.hidden
        self.hidden -= hides
        if not shown:
            return
        if tag in LISTS:
            self.flows[-1].marked = False
        if tag in ("td", "th"):
            cell, columns = self.flows.pop().text(), self.columns.pop()
            if not self.tables:
                self.flows[-1].add(f" {cell} ")
            else:
                if not self.tables[-1]:
                    self.tables[-1].append([])
                self.tables[-1][-1] += [cell, *[""] * (columns - 1)]
        elif tag == "table":
            outside = self.flows.pop().text()
            text = "\n".join(filter(None, [outside, table_text(self.tables.pop())]))
            if text:
                self.flows[-1].verbatim(text)
        elif tag in ("ul", "ol"):
            self.lists.pop()
        if tag in BLOCKS:
            self.flows[-1].new_line(2 if tag in PARAGRAPHS and not self.lists else 1)


def table_text(rows: list[list[str]]) -> str:
    """Rows of cells as lines with aligned columns; cells of several lines keep them."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    columns = zip_longest(*cells, fillvalue=[""])
    widths = [max((len(line) for cell in column for line in cell if len(line) <= WIDEST_PADDED), default=0) for column in columns]
    return "\n".join(
        CELL_GAP.join(text.ljust(width) for text, width in zip(line, widths)).rstrip()
        for row in cells
        for line in zip_longest(*row, fillvalue="")
    )


def visible_text(html: str) -> str:
    """The visible text of a page."""
    page = PageText()
    page.feed(html)
    return page.result()


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``text``, the visible text of every page, one row per input row.

    A null or empty page has an empty text. Broken markup is read as browsers
    do where end tags are missing or stray. Other input columns are not read.
    """
    source = pages.select(pages[id_column].alias("id"), pages[html_column].alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    schema = f"id {source.schema['id'].dataType.simpleString()}, text string"
    return source.mapInArrow(extract, schema).withColumnRenamed("id", id_column)

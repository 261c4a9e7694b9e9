"""Extract the visible text of web pages, laid out as in a text-mode browser.

Paragraphs, headings, lists and tables are separated by a blank line, and other blocks by a line break.
List items get a marker and a hanging indent, and table cells are padded into columns. Visibility is determined
by tags, attributes and the page's embedded styles; external style sheets and scripts are not evaluated.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.batches import make_text_udf
from hazecast.llm.columns import expand_struct
from hazecast.llm.html_tree import BLOCKS, HEADINGS, LISTS, PREFORMATTED, Element, parse

_BLANK_LINE_TAGS = HEADINGS | {"p", "pre", "blockquote", "dl", "figure", "hr", "table"}
_LINE_BREAK_TAGS = BLOCKS | {"option", "caption", "tr"}
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
    "table-caption",
}
_ROLE_BY_TAG = {"table": "table", "tr": "row", "td": "cell", "th": "cell"}
_ROLE_BY_DISPLAY = {"table": "table", "table-row": "row", "table-cell": "cell"}
_WHITE_SPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NEWLINE_BEFORE_TEXT = re.compile(r"\n(?!\n)")
_LEADING_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

_BULLET = "- "
_CELL_SEPARATOR = " | "

# A render task yields subtasks for its child nodes, so deeply nested pages can be rendered without recursion.
RenderTask = Iterator["Work"]


class _LineBuffer:
    """Accumulates output text. Line breaks, separators and list markers are deferred until text follows them."""

    def __init__(self) -> None:
        self._parts: list[str | tuple[int, _LineBuffer]] = []
        self._breaks = 0
        self._gap = ""
        self._after_cell = False
        self.marker = ""

    def separate(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def cell_edge(self, is_end: bool) -> None:
        self._gap = (
            _CELL_SEPARATOR if self._after_cell and not is_end else self._gap or " "
        )
        self._after_cell |= is_end

    def verbatim(self, text: str) -> None:
        if body := text.rstrip("\n"):
            if self._parts:
                self._parts.append("\n" * self._breaks or self._gap)
            self._parts.append(self.marker + body)
            self._breaks, self._gap, self._after_cell, self.marker = 0, "", False, ""
        self._breaks += len(text) - len(body)

    def words(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        self._gap = self._gap or " " * text.startswith(" ")
        self.verbatim(text.strip(" "))
        self._gap = self._gap or " " * text.endswith(" ")

    def hang(self, marker: str, child: _LineBuffer) -> None:
        """Append a child buffer after a marker, with a hanging indent.

        Indentation is deferred to :meth:`text`, so it is applied only once regardless of nesting depth.
        """
        if child._parts:
            self.verbatim(marker)
            self._parts.append((len(marker), child))

    def text(self) -> str:
        chunks, stack = [], [(0, self)]
        while stack:
            indent, part = stack.pop()
            if isinstance(part, str):
                chunks.append(
                    ("\n" + " " * indent).join(_NEWLINE_BEFORE_TEXT.split(part))
                    if indent
                    else part
                )
                continue
            children = []
            for part_type, run in groupby(part._parts, type):
                children += (
                    [(indent, "".join(run))]
                    if part_type is str
                    else [(indent + offset, child) for offset, child in run]
                )
            stack += reversed(children)
        return "".join(chunks)


@dataclass(slots=True)
class _RowSpanCoverage:
    """The column ``edges`` of adjacent cells spanning down from earlier rows, valid until row ``until`` (exclusive).

    Subsequent rows share one instance so that they do not each iterate over every spanning cell.
    """

    edges: list[int]
    until: int
    line: str = ""

    def blanks(self, offsets: dict[int, int]) -> str:
        widths = (
            offsets[stop] - offsets[start] for start, stop in pairwise(self.edges)
        )
        self.line = self.line or "".join(
            _CELL_SEPARATOR.rjust(width) for width in widths
        )
        return self.line


@dataclass(slots=True)
class _Cell:
    """A table cell spanning columns ``[start, stop)``, or a placeholder if they are ``covered`` by row spans."""

    start: int
    stop: int
    text: str = ""
    covered: _RowSpanCoverage | None = None


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _LEADING_INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _width(line: str) -> int:
    """Return the terminal display width, counting wide characters as two columns and combining ones as zero."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in line
        if not unicodedata.combining(c)
    )


def _get_table_role(element: Element) -> str | None:
    return _ROLE_BY_TAG.get(element.name) or _ROLE_BY_DISPLAY.get(
        element.style.get("display")
    )


def _extract_by_role(root: Element, role: str) -> list[Element]:
    """Detach and return the descendants with the given table role, without descending into nested tables."""
    extracted, stack = [], [(None, root)]
    while stack:
        parent, node = stack.pop()
        node_role = (
            _get_table_role(node) if parent and isinstance(node, Element) else None
        )
        if parent:
            (extracted if node_role == role else parent.children).append(node)
        if isinstance(node, Element) and node_role not in (role, "table"):
            stack += [(node, child) for child in reversed(node.children)]
            node.children = []
    return extracted


def _find_covered_columns(
    column: int,
    row: int,
    spans: dict[int, tuple[int, int]],
    cache: dict[int, _RowSpanCoverage],
) -> _RowSpanCoverage:
    """Return the consecutive columns covered by row spans, starting at ``column``.

    ``spans`` maps each cell's start column to its exclusive end column and end row.
    """
    if column not in cache or cache[column].until <= row:
        cache[column] = _RowSpanCoverage([column], spans[column][1])
    coverage = cache[column]
    while (span_end := spans.get(coverage.edges[-1])) and span_end[1] > row:
        coverage.edges.append(span_end[0])
        coverage.until = min(coverage.until, span_end[1])
    return coverage


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Map each column that starts or ends a cell to its offset in the line, up to the last column that starts one."""
    offsets = {0: 0}
    max_offset = 0
    last_start = max((cell.start for cell in cells), default=0)
    for cell in sorted(
        (cell for cell in cells if cell.stop <= last_start), key=lambda cell: cell.stop
    ):
        required_offset = (
            offsets[cell.start]
            + max(map(_width, cell.text.split("\n")))
            + len(_CELL_SEPARATOR)
        )
        offsets[cell.stop] = max_offset = max(max_offset, required_offset)
    return offsets


def _padded(cell: _Cell, line: str, offsets: dict[int, int]) -> str:
    width = offsets[cell.stop] - offsets[cell.start] - len(_CELL_SEPARATOR)
    return (
        cell.covered.blanks(offsets)[:width]
        if cell.covered
        else line + " " * (width - _width(line))
    )


def _render_row_lines(cells: list[_Cell], offsets: dict[int, int]) -> Iterator[str]:
    # A single cell needs no alignment, so emit its text without splitting it into lines.
    if len(cells) == 1 and " \n" not in cells[0].text:
        if cells[0].text:
            yield cells[0].text.removeprefix("\n").rstrip(" ")
        return
    cell_lines = [cell.text.split("\n") for cell in cells]
    for line_idx in range(max(map(len, cell_lines), default=0)):
        while len(cell_lines[-1]) <= line_idx:
            cell_lines.pop()
        texts = [
            lines[line_idx] if line_idx < len(lines) else "" for lines in cell_lines
        ]
        while texts and not texts[-1]:
            texts.pop()
        if texts or line_idx:
            padded = [
                _padded(cell, text, offsets) for cell, text in zip(cells, texts[:-1])
            ]
            yield _CELL_SEPARATOR.join(padded + texts[-1:]).rstrip(" ")


def _count_line_breaks(element: Element, in_item: bool) -> int:
    display = element.style.get("display", "")
    if display.startswith("inline") or display == "table-cell":
        return 0
    if element.name in _BLANK_LINE_TAGS or element.name in LISTS and not in_item:
        return 2
    return int(element.name in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


class _PageRenderer:
    """Renders a page as text. List items are indented and table cells aligned only if ``padded`` is true."""

    def __init__(self, padded: bool) -> None:
        self._padded = padded

    def text(self, document: Element) -> str:
        buffer = _LineBuffer()
        stack = [self._nodes(document.children, buffer, False, False)]
        while stack:
            if subtask := next(stack[-1], None):
                stack.append(subtask)
            else:
                stack.pop()
        return buffer.text()

    def _nodes(
        self,
        nodes: list[Element | str],
        buffer: _LineBuffer,
        verbatim: bool,
        in_item: bool,
    ) -> RenderTask:
        for node in nodes:
            if isinstance(node, str):
                (buffer.verbatim if verbatim else buffer.words)(node)
            else:
                yield self._element(node, buffer, verbatim, in_item)

    def _element(
        self, node: Element, buffer: _LineBuffer, verbatim: bool, in_item: bool
    ) -> RenderTask:
        if node.name in PREFORMATTED:
            verbatim = True
            if node.children and isinstance(node.children[0], str):
                node.children[0] = node.children[0].removeprefix("\n")
        if "white-space" in node.style:
            verbatim = node.style["white-space"].startswith(("pre", "break"))

        breaks = _count_line_breaks(node, in_item)
        role = _get_table_role(node)
        buffer.separate(breaks)
        if node.name == "br":
            buffer.line_break()
        elif node.name == "li":
            yield self._item(node, _BULLET, buffer, verbatim)
        elif node.name in LISTS:
            yield self._list(node, buffer, verbatim)
        elif role == "table" and self._padded:
            yield self._table(node, buffer, verbatim)
        elif role == "cell":
            buffer.cell_edge(is_end=False)
            yield self._nodes(node.children, buffer, verbatim, in_item)
            buffer.cell_edge(is_end=True)
        else:
            yield from self._nodes(node.children, buffer, verbatim, in_item)
        buffer.separate(breaks)

    def _item(
        self, item: Element, marker: str, buffer: _LineBuffer, verbatim: bool
    ) -> RenderTask:
        buffer.separate(1)
        if not self._padded:
            buffer.marker = marker
            yield self._nodes(item.children, buffer, verbatim, True)
            buffer.marker = ""
        else:
            yield self._nodes(
                item.children, item_buffer := _LineBuffer(), verbatim, True
            )
            buffer.hang(marker, item_buffer)
        buffer.separate(1)

    def _list(
        self, element: Element, buffer: _LineBuffer, verbatim: bool
    ) -> RenderTask:
        item_mask = [
            isinstance(child, Element) and child.name == "li"
            for child in element.children
        ]
        step = -1 if "reversed" in element.attributes else 1
        number = _parse_int_attribute(
            element, "start", 1 if step > 0 else sum(item_mask)
        )
        for child, is_item in zip(element.children, item_mask):
            if is_item:
                number = _parse_int_attribute(child, "value", number)
                yield self._item(
                    child,
                    f"{number}. " if element.name == "ol" else _BULLET,
                    buffer,
                    verbatim,
                )
                number += step
            else:
                yield self._nodes([child], buffer, verbatim, True)

    def _table(self, table: Element, buffer: _LineBuffer, verbatim: bool) -> RenderTask:
        """Render the caption and any other content outside of cells, followed by the rows."""
        rows = _extract_by_role(table, "row")
        grid = []
        spans = {}
        coverage_cache = {}
        for row_idx, row in enumerate(rows):
            cells, column = [], 0
            for cell in _extract_by_role(row, "cell"):
                if column in spans and spans[column][1] > row_idx:
                    coverage = _find_covered_columns(
                        column, row_idx, spans, coverage_cache
                    )
                    cells.append(
                        _Cell(column, column := coverage.edges[-1], covered=coverage)
                    )
                yield self._nodes(
                    cell.children, child_buffer := _LineBuffer(), verbatim, False
                )
                stop = column + max(_parse_int_attribute(cell, "colspan", 1), 1)
                spans[column] = stop, row_idx + _parse_int_attribute(cell, "rowspan", 1)
                cells.append(_Cell(column, column := stop, child_buffer.text()))
            grid.append(cells)

        non_cell_nodes = [
            *table.children,
            *(node for row in rows for node in row.children),
        ]
        yield self._nodes(
            non_cell_nodes, child_buffer := _LineBuffer(), verbatim, False
        )
        offsets = _compute_column_offsets([cell for cells in grid for cell in cells])
        lines = [line for cells in grid for line in _render_row_lines(cells, offsets)]
        buffer.verbatim("\n".join([*filter(None, [child_buffer.text()]), *lines]))


def render(html: str, padded: bool = True) -> str:
    """Return the visible text of one page, applying the same rules regardless of page size.

    Padding can grow quadratically with page size, for example with thousands of nested lists. With ``padded=False``,
    text, list markers, cell separators and block breaks are preserved, but indentation and alignment are omitted.
    """
    return _PageRenderer(padded).text(parse(html))


def visible_text(html: Column | str, padded: bool = True) -> Column:
    """Return a column with each page's visible text, or an empty string if the page is null or has none."""

    def render_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [render(page, padded) for page in pages.to_pylist()], pa.string()
        )

    return make_text_udf(lambda: render_batch, "string")(html)


def extract_text(
    df: DataFrame, html_column: str = "html", padded: bool = True
) -> DataFrame:
    """Replace ``html_column``, and any existing ``text`` column, with a ``text`` column produced by :func:`render`.

    Pages of any length and nesting depth are rendered in full, without a shuffle. Null and empty pages produce an
    empty string, duplicate rows are preserved, and empty input produces empty output.
    """
    rendered_df = expand_struct(
        df, F.struct(visible_text(html_column, padded).alias("text"))
    )
    return (
        rendered_df if html_column.lower() == "text" else rendered_df.drop(html_column)
    )

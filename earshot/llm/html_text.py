"""Extract the visible text of web pages, approximating a browser's layout.

Paragraphs are separated by blank lines, list items get markers and indentation, and table cells
are padded into aligned columns. Boilerplate removal is left to downstream filters.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.llm.batches import with_computed_columns
from earshot.llm.columns import sanitize_text
from earshot.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

# Elements whose content is not rendered by a browser with scripts and plug-ins enabled.
_NON_RENDERED_TAGS = set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_PREFORMATTED_TAGS = {"pre", "textarea", "xmp"}
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}
_CELL_GAP = 2
# Wider cells overflow their column, so that one long cell does not add padding to every other row.
_MAX_COLUMN_WIDTH = 60
_MAX_SPAN = 100
_SPACES = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_DECLARATION = re.compile(r"(?<![\w-])(display|visibility|white-space)\s*:\s*([\w-]+)")


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the visible text of the ``html`` column, without a shuffle.

    Excludes comments, non-rendered elements such as scripts, elements with ``hidden``, closed
    dialogs and details, and anything hidden by ``display`` or ``visibility`` in a ``style``
    attribute or in a CSS rule for a single tag, class or id. Null and empty pages produce an empty
    string. Long, deeply nested and malformed pages are rendered in full. Duplicate rows get the
    same result, and an existing ``text`` column is overwritten.
    """

    def render_batch(html_pages: pa.Array) -> list[list[str]]:
        return [[render_page(page) for page in html_pages.to_pylist()]]

    return with_computed_columns(
        pages, render_batch, "text string", sanitize_text(html)
    )


def render_page(page: str) -> str:
    """Return the visible text of a single HTML page."""
    page = (
        page.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    root, stylesheet = parse_html(page)
    return "\n".join(
        _Layout(_parse_style_rules(stylesheet)).lines(root, _InheritedState())
    )


def _parse_style_rules(stylesheet: str) -> dict[str, dict[str, str]]:
    """Map each CSS selector to its declarations, skipping conditional blocks such as ``@media``."""
    rules, selector_stack = defaultdict(dict), []
    tokens = re.split(r"([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)", "", stylesheet))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif (
            selector_stack
            and (selectors := selector_stack.pop())
            and not selector_stack
        ):
            declarations = dict(_DECLARATION.findall(text.lower()))
            for selector in selectors.split(","):
                rules[selector.strip()].update(declarations)
    return rules


class _InheritedState(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    in_item: bool = False


class _TextFlow:
    """Text buffer that defers whitespace until the next text, so it collapses like CSS margins."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def words(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        self.verbatim(text.strip(" "))
        self._space |= text.endswith(" ")

    def verbatim(self, text: str) -> None:
        if content := text.rstrip("\n"):
            separator = "\n" * self._breaks or " " * self._space
            self._parts.append(separator + content if self._parts else content)
            self._breaks, self._space = 0, False
        self._breaks += len(text) - len(content)

    def gap(self, n_breaks: int) -> None:
        self._breaks = max(self._breaks, n_breaks)

    def lines(self) -> list[str]:
        return "".join(self._parts).strip("\n").split("\n") if self._parts else []


class _Layout:
    def __init__(self, rules: dict[str, dict[str, str]]) -> None:
        self._rules = rules
        self._next_numbers: list[int | None] = [None]

    def lines(self, element: Element, state: _InheritedState) -> list[str]:
        """Render an element's content as a standalone block and return its lines."""
        flow = _TextFlow()
        self._content(element, state, flow)
        return flow.lines()

    def _shown(self, parent: Element, state: _InheritedState) -> Iterator[tuple]:
        """Yield ``(child, state, display)`` for each child that takes part in the layout."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if state.visible and not is_collapsed:
                    yield child, state, None
                continue
            style = self._style(child)
            attributes = child.attributes
            is_hidden = (
                "hidden" in attributes
                or child.tag == "dialog"
                and "open" not in attributes
            )
            display = style.get("display", "none" if is_hidden else None)
            if (
                display == "none"
                or child.tag in _NON_RENDERED_TAGS
                or is_collapsed
                and child.tag != "summary"
            ):
                continue
            visible, preformatted, in_item = state
            if style.get("visibility") in ("visible", "hidden", "collapse"):
                visible = style["visibility"] == "visible"
            preformatted |= child.tag in _PREFORMATTED_TAGS or "pre" in style.get(
                "white-space", ""
            )
            yield child, _InheritedState(visible, preformatted, in_item), display

    def _style(self, element: Element) -> dict[str, str]:
        attributes, style = element.attributes, {}
        class_selectors = (f".{name}" for name in attributes.get("class", "").split())
        for suffix in ("", *class_selectors, f"#{attributes.get('id', '')}"):
            for selector in (suffix, element.tag + suffix):
                style.update(self._rules.get(selector, ()))
        return style | dict(_DECLARATION.findall(attributes.get("style", "").lower()))

    def _content(
        self, element: Element, state: _InheritedState, flow: _TextFlow
    ) -> None:
        for child_args in self._shown(element, state):
            self._place(*child_args, flow)

    def _place(
        self, node: Element | str, state: _InheritedState, display: str, flow: _TextFlow
    ) -> None:
        if isinstance(node, str):
            (flow.verbatim if state.preformatted else flow.words)(node)
            return
        margin = _get_margin(node.tag, display, state.in_item)
        flow.gap(margin)
        if node.tag == "br":
            flow.verbatim("\n")
        elif node.tag == "table":
            rows = list(self._rows(node, state, flow))
            flow.gap(1)
            flow.verbatim("\n".join(_align_table_rows(rows)))
        elif node.tag in ("blockquote", "dd", "li"):
            self._item(node, state, flow)
        elif node.tag in LIST_TAGS:
            self._next_numbers.append(
                _parse_int_attribute(node, "start", 1) if node.tag == "ol" else None
            )
            self._content(node, state, flow)
            self._next_numbers.pop()
        else:
            self._content(node, state, flow)
        flow.gap(margin)

    def _item(self, item: Element, state: _InheritedState, flow: _TextFlow) -> None:
        marker = "- " if item.tag == "li" else "  "
        if item.tag == "li" and self._next_numbers[-1] is not None:
            number = _parse_int_attribute(item, "value", self._next_numbers[-1])
            marker, self._next_numbers[-1] = f"{number}. ", number + 1
        if lines := self.lines(item, state._replace(in_item=True)):
            indented_lines = (line and " " * len(marker) + line for line in lines[1:])
            flow.verbatim("\n".join([marker + lines[0], *indented_lines]))

    def _rows(
        self, element: Element, state: _InheritedState, flow: _TextFlow
    ) -> Iterator[list[tuple]]:
        """Yield rows of ``(lines, colspan, rowspan)`` cells.

        Captions and any other content outside a cell are rendered above the table.
        """
        cells = []
        for child, child_state, display in self._shown(element, state):
            tag = getattr(child, "tag", None)
            if tag in CELL_TAGS:
                spans = (
                    _parse_int_attribute(child, name, 1)
                    for name in ("colspan", "rowspan")
                )
                colspan, rowspan = (min(max(span, 1), _MAX_SPAN) for span in spans)
                cells.append((self.lines(child, child_state), colspan, rowspan))
            elif tag == "tr" or tag in ROW_GROUP_TAGS:
                yield from self._rows(child, child_state, flow)
            else:
                self._place(child, child_state, display, flow)
        if cells:
            yield cells


def _get_margin(tag: str, display: str | None, in_item: bool) -> int:
    """Return the number of line breaks before and after an element."""
    if tag in PARAGRAPH_TAGS:
        return 1 if in_item and tag in LIST_TAGS else 2
    return int(tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*-?[0-9]{1,9}", element.attributes.get(attribute, ""))
    return int(match[0]) if match else default


def _align_table_rows(rows: list[list[tuple]]) -> Iterator[str]:
    """Yield the text lines of a table, with each cell left-aligned in its column."""
    grid = [[] for _ in rows]
    next_free_row = defaultdict(int)
    for index, cells in enumerate(rows):
        column = 0
        for lines, colspan, rowspan in cells:
            while next_free_row[column] > index:
                column += 1
            next_free_row.update(
                dict.fromkeys(range(column, column + colspan), index + rowspan)
            )
            grid[index].append((column, column + colspan, lines))
            column += colspan
    offsets, min_widths = [0], defaultdict(list)
    for start, end, lines in (cell for cells in grid for cell in cells if cell[2]):
        min_widths[end].append(
            (start, min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _CELL_GAP)
        )
    for end in range(1, len(next_free_row) + 1):
        offsets.append(
            max(
                [
                    offsets[-1],
                    *(offsets[start] + width for start, width in min_widths[end]),
                ]
            )
        )
    for cells in grid:
        texts_by_line = defaultdict(list)
        for start, _, lines in cells:
            for index, line in enumerate(lines):
                texts_by_line[index].append((offsets[start], line))
        yield from map(_join_with_padding, texts_by_line.values())


def _join_with_padding(texts: list[tuple[int, str]]) -> str:
    parts, line_width = [], 0
    for offset, text in texts:
        padding = max(offset - line_width, _CELL_GAP if parts else 0)
        parts.append(" " * padding + text)
        line_width += padding + _display_width(text)
    return "".join(parts).rstrip(" ")


def _display_width(text: str) -> int:
    """Return the display width: wide East Asian characters count as 2, combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_chars
    )

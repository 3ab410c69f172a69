"""A lenient HTML parser that builds an element tree and infers omitted optional tags."""

from __future__ import annotations

import html
import re
from collections.abc import Collection
from dataclasses import dataclass, field

# As in browsers, elements nested deeper than this become siblings.
MAX_DEPTH = 128

# Element categories, following the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"dir", "menu", "ol", "ul"}
PARAGRAPH_TAGS = (
    {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
    | HEADING_TAGS
    | LIST_TAGS
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary".split()
)
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
_TABLE_PART_TAGS = {"caption", "tr"} | CELL_TAGS | ROW_GROUP_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FOREIGN_TAGS = {"math", "svg"}
_SCOPE_TAGS = {"button", "caption", "object", "table", "template"} | CELL_TAGS
# Start tag -> (tags it implicitly closes, scope tags that stop the search for an open element).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, _SCOPE_TAGS),
    "li": ({"li"}, LIST_TAGS | _SCOPE_TAGS),
    "dd": ({"dd", "dt"}, {"dl"} | _SCOPE_TAGS),
    "dt": ({"dd", "dt"}, {"dl"} | _SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}

# Matches a comment, tag or declaration. Each may run to the end of the page to avoid backtracking.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{32,}")


@dataclass
class Element:
    """An HTML element whose children are elements or text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(page: str) -> tuple[Element, str]:
    """Parse possibly malformed HTML and return the root element and concatenated stylesheets."""
    builder, stylesheets, pos = _TreeBuilder(), [], 0
    while match := _MARKUP.search(page, pos):
        builder.text(_decoded(page[pos : match.start()]))
        (is_end_tag, tag, raw_attributes), pos = match.groups(""), match.end()
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag:
            attribute_matches = reversed(_ATTRIBUTE.findall(raw_attributes))
            attributes = {
                name.lower(): "".join(value_groups)
                for name, *value_groups in attribute_matches
            }
            is_open = builder.start(tag, attributes, raw_attributes.endswith("/"))
            if is_open and tag in _RAW_TEXT_TAGS:
                content_end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(page, pos)
                    .start()
                )
                content, pos = page[pos:content_end], content_end
                builder.text(_decoded(content) if tag == "textarea" else content)
                if tag == "style" and attributes.get("media", "all") in (
                    "all",
                    "screen",
                ):
                    stylesheets.append(content)
    builder.text(_decoded(page[pos:]))
    return builder.root, "\n".join(stylesheets)


def _decoded(text: str) -> str:
    # Replace oversized character references first: int() raises on thousands of digits.
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("&#65533", text)) if "&" in text else text
    )


class _TreeBuilder:
    """Builds the tree from a stack of open elements.

    No node is created for ``head``, since none of its content is rendered.
    """

    def __init__(self) -> None:
        self.root = Element("")
        self._open = [self.root]

    def text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(self, tag: str, attributes: dict[str, str], self_closing: bool) -> bool:
        """Handle a start tag and return whether the element is left open."""
        if (
            tag in ("head", "colgroup")
            or tag in _TABLE_PART_TAGS
            and not self._enter_table(tag)
        ):
            return False
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._open.pop()
        is_empty = (
            tag in _VOID_TAGS
            or self_closing
            and (tag in _FOREIGN_TAGS or self._depth_of(_FOREIGN_TAGS))
        )
        self._add(Element(tag, attributes), stays_open=not is_empty)
        return not is_empty

    def end(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        scope_tags = (
            {"table"} if tag == "table" or tag in _TABLE_PART_TAGS else _SCOPE_TAGS
        )
        was_closed = self._close(
            HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope_tags
        )
        if not was_closed and tag in ("br", "p"):
            self._add(Element(tag), stays_open=False)

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to a valid parent for this table tag, and return whether one exists.

        Opens an implicit ``tr`` for a cell that has no row.
        """
        parent_tags = {"table"} | (
            ROW_GROUP_TAGS if tag in CELL_TAGS or tag == "tr" else set()
        )
        depth = self._depth_of(
            parent_tags | {"tr"} if tag in CELL_TAGS else parent_tags, {"template"}
        )
        if depth:
            del self._open[depth + 1 :]
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._add(Element("tr"), stays_open=True)
        return bool(depth)

    def _add(self, element: Element, stays_open: bool) -> None:
        if stays_open:
            del self._open[MAX_DEPTH:]
        self._open[-1].children.append(element)
        if stays_open:
            self._open.append(element)

    def _close(self, tags: Collection[str], scope_tags: Collection[str]) -> bool:
        if not (depth := self._depth_of(tags, scope_tags)):
            return False
        target, *descendants = self._open[depth:]
        is_inline = not any(
            target.tag in category
            for category in (BLOCK_TAGS, _SCOPE_TAGS, _TABLE_PART_TAGS)
        )
        # Closing a misnested inline element leaves its block-level descendants open.
        self._open[depth:] = [
            element
            for element in descendants
            if is_inline and element.tag in BLOCK_TAGS
        ]
        return True

    def _depth_of(self, tags: Collection[str], scope_tags: Collection[str] = ()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return 0

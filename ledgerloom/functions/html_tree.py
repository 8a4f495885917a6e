"""Lenient parser that builds an element tree from malformed HTML.

Spark's ``xpath`` functions require well-formed XML, which the stored pages never are. This parser
applies the browser error-recovery rules that determine the contents of a row, cell or link. It
handles omitted end tags, unmatched tags, misplaced table content, and markup-like text in scripts
and comments. Unlike a browser, it does not reopen a formatting tag such as ``<b>`` after its parent
has been closed.
"""

import html
import re
from collections import defaultdict
from html.entities import html5
from itertools import batched
from xml.etree.ElementTree import Element, SubElement

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+"""
_TEXT_ONLY = "script|style|title|textarea|xmp|iframe|noembed|noframes|template"
_MARKUP = re.compile(
    rf"""
    <(?: td>([^<]*+)</td>                               # a whole cell that holds only text
       | (/[a-z]++|td|tr)>                              # the commonest tags, tried first
       | (?i:({_TEXT_ONLY})(?=[\s/>]){_ATTRIBUTES}>     # an element that holds only text
             (.*?)(?:</\3[\s/][^>]*>?|</\3>|\Z))
       | (/?[a-zA-Z][^\s/>]*+{_ATTRIBUTES})>            # any other start or end tag
       | /?[a-zA-Z].*                                   # a tag cut off by the end of the page
       | !--(?:-?>|.*?(?:--!?>|\Z)) | [!?/][^>]*>?      # a comment or declaration
    )
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"(/?)([^\s/]+)(.*)", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#\w+;?|&([a-zA-Z0-9]++(?:;|(?!=)))")

_CELLS = {"td", "th", "caption"}
_SECTIONS = {"tbody", "thead", "tfoot", "colgroup", "col"}
_BETWEEN_CELLS = {"table", "tr"}
_TABLE_PARTS = _BETWEEN_CELLS | _CELLS | _SECTIONS
_WITH_ENTITIES = {"title", "textarea"}
_IGNORED = {"html", "head", "body"}
_EMPTY = set("area base br embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote center dd div dl dt fieldset figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section ul".split()
)
_LIST_LIMITS = _TABLE_PARTS | {"dl", "ol", "ul"}


def parse(page: str) -> Element:
    """Parse an HTML page into an element tree with lowercase tag names and decoded entities."""
    tree = _OpenElementStack()
    tag_cache: dict[str, tuple] = {}
    leading_text, *tokens = _MARKUP.split(
        page.replace("\r\n", "\n").replace("\r", "\n")
    )
    tree.add_text(leading_text)
    for cell, common_tag, raw_tag, content, other_tag, text in batched(
        tokens, _MARKUP.groups + 1
    ):
        if cell is not None:
            tree.add_plain_cell(cell)
        elif source := common_tag or other_tag:
            if source not in tag_cache:
                tag_cache[source] = _parse_tag(source)
            is_end, tag, attributes = tag_cache[source]
            if is_end:
                tree.end(tag)
            elif tag in _TABLE_PARTS:
                tree.start_table_part(tag, attributes)
            else:
                tree.start(tag, attributes)
        elif raw_tag:
            element = tree.add(Element(raw_tag.lower()))
            if element.tag != "template":
                element.text = (
                    _unescape(content) if element.tag in _WITH_ENTITIES else content
                )
        else:
            tree.add(Element("#comment"))
        if text:
            tree.add_text(text)
    return tree.stack[0]


def _parse_tag(source: str) -> tuple[bool, str, dict[str, str]]:
    """Parse a tag into ``(is_end, name, attributes)``, keeping each attribute's first value."""
    slash, tag, attribute_text = _TAG.match(source).groups()
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        attribute_text
    ):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(name.lower(), _ENTITY.sub(_decode_entity, value))
    return bool(slash), tag.lower(), attributes


def _decode_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value.

    Named entities must match in full, so a query string like ``&copy=1&regions`` is preserved.
    """
    return _unescape(match[0]) if match[1] is None else html5.get(match[1], match[0])


def _unescape(text: str) -> str:
    try:
        return html.unescape(text.replace("&nbsp;", "\N{NO-BREAK SPACE}"))
    except ValueError:  # numeric character reference with thousands of digits
        return text


class _OpenElementStack:
    """Stack of open elements, from the root to the current insertion point."""

    def __init__(self) -> None:
        self.stack = [Element("html")]
        self.tables: list[int] = []  # stack index of each open table
        self.opened_at: dict[str, list[int]] = defaultdict(
            list
        )  # stack indices of other tags

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _IGNORED:
            return
        if tag in ("a", "li", "dd", "dt"):
            self._close(tag, _LIST_LIMITS)
        if tag in _BLOCKS:
            self._close("p", _TABLE_PARTS)
        element = self.add(Element(tag, attributes))
        if tag not in _EMPTY:
            self._open(element)

    def start_table_part(self, tag: str, attributes: dict[str, str]) -> None:
        stack, tables = self.stack, self.tables
        if tag == "table":
            if tables and not any(
                element.tag in _CELLS for element in stack[tables[-1] :]
            ):
                self.end("table")
            self._close("p", _TABLE_PARTS)
            tables.append(len(stack))
        elif not tables:
            return
        elif tag in ("td", "th"):
            row_depth = tables[-1] + 1
            del stack[row_depth + 1 :]
            if stack[-1].tag != "tr":
                stack[row_depth:] = [SubElement(stack[row_depth - 1], "tr")]
        else:
            del stack[tables[-1] + 1 :]
        element = SubElement(stack[-1], tag, attributes)
        if (
            tag not in _SECTIONS
        ):  # section elements stay empty and only mark row group boundaries
            stack.append(element)

    def end(self, tag: str) -> None:
        if tag == "table":
            if self.tables:
                del self.stack[self.tables.pop() :]
        elif tag == self.stack[-1].tag and tag not in _IGNORED:
            self.stack.pop()
        elif tag in _SECTIONS:
            self.start_table_part(tag, {})
        elif tag in _TABLE_PARTS:
            self._close(tag, {"table"})
        elif not self._close(tag, _TABLE_PARTS) and tag in ("br", "p"):
            self.add(Element(tag))

    def add(self, element: Element) -> Element:
        if self.stack[-1].tag in _BETWEEN_CELLS:
            self._table_holder().insert(-1, element)
        else:
            self.stack[-1].append(element)
        return element

    def add_plain_cell(self, text: str) -> None:
        if self.stack[-1].tag == "tr":
            cell = SubElement(self.stack[-1], "td")
            if text:
                cell.text = _unescape(text) if "&" in text else text
            return
        self.start_table_part("td", {})
        if text:
            self.add_text(text)
        self.end("td")

    def add_text(self, text: str) -> None:
        parent = self.stack[-1]
        index = len(parent)
        if parent.tag in _BETWEEN_CELLS:
            if not text.strip(" \t\n\f"):
                return
            parent = self._table_holder()
            index = len(parent) - 1
        if "&" in text:
            text = _unescape(text)
        if index:
            parent[index - 1].tail = (parent[index - 1].tail or "") + text
        else:
            parent.text = (parent.text or "") + text

    def _table_holder(self) -> Element:
        """Return the current table's parent, used for HTML foster parenting.

        Content inside a table but outside its cells is inserted here, before the table.
        """
        return self.stack[self.tables[-1] - 1]

    def _open(self, element: Element) -> None:
        self.opened_at[element.tag].append(len(self.stack))
        self.stack.append(element)

    def _is_open(self, tag: str) -> bool:
        """Check if ``tag`` is open without scanning the stack, which unclosed tags make deep."""
        depths, stack = self.opened_at[tag], self.stack
        while depths and (depths[-1] >= len(stack) or stack[depths[-1]].tag != tag):
            depths.pop()
        return bool(depths)

    def _close(self, tag: str, boundary_tags: set[str]) -> bool:
        """Close the innermost open ``tag``, unless one of ``boundary_tags`` was opened after it."""
        if tag not in _TABLE_PARTS and not self._is_open(tag):
            return False
        depth = len(self.stack) - 1
        while self.stack[depth].tag != tag:
            if depth == 0 or self.stack[depth].tag in boundary_tags:
                return False
            depth -= 1
        open_descendants = self.stack[depth + 1 :]
        del self.stack[depth:]
        if tag not in _BLOCKS and tag not in _TABLE_PARTS:
            # A misnested inline end tag leaves its descendant block elements open.
            for element in open_descendants:
                if element.tag in _BLOCKS:
                    self._open(element)
        return True

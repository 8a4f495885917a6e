"""Raw texts and links picked out of a column of HTML.

One Arrow UDF does the picking and nothing else. Keys, numbers and dates are read from its texts by
native expressions.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.functions import html_tree, table_grid

# The code travels with the UDF, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(html_tree)
cloudpickle.register_pickle_by_value(table_grid)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXTS = pa.list_(pa.string())
_PAGES_AT_ONCE = 32
_PAGES_PER_RESULT = 256


class Selector(NamedTuple):
    """Which elements to take (an ElementTree path), and what to read from each."""

    path: str
    read: Callable[[Element], Any]
    value_type: pa.DataType


def links(path: str) -> Selector:
    """Per element, its ``href`` and its first direct text node as ``text``."""
    return Selector(path, _link, pa.struct({"href": pa.string(), "text": pa.string()}))


def own_texts(path: str) -> Selector:
    """Per element, its direct text nodes."""
    return Selector(path, _get_direct_text_nodes, _TEXTS)


def inner_tokens_selector(path: str) -> Selector:
    """Per element, the stripped, non-empty text nodes inside its descendants."""
    return Selector(path, _get_inner_tokens, _TEXTS)


def grids(path: str) -> Selector:
    """Once per page, the tables at ``path`` as a browser lays them out.

    A row has its ``row_no`` among the rows of all these tables, the first token of the cell that
    covers each column as ``texts``, and as ``first_width`` how many columns the first cell covers.
    """
    row = pa.struct({"row_no": pa.int32(), "first_width": pa.int32(), "texts": _TEXTS})
    return Selector(".", partial(_extract_table_grids, path), pa.list_(pa.list_(row)))


def extract_html_fields(html: Column, **selectors: Selector) -> Column:
    """A struct with one array per selector, in document order. Each page is parsed once."""
    result_type = pa.struct(
        {name: pa.list_(s.value_type) for name, s in selectors.items()}
    )

    def scrape_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Results leave in slices, so a worker never holds those of a whole batch.
        for pages in batches:
            for start in range(0, len(pages), _PAGES_PER_RESULT):
                yield _scrape_batch(
                    pages.slice(start, _PAGES_PER_RESULT), selectors, result_type
                )

    # Marked non-deterministic only so that Catalyst never copies the call into a filter.
    return F.arrow_udf(scrape_pages, from_arrow_type(result_type)).asNondeterministic()(
        html
    )


def _scrape_batch(
    pages: pa.Array, selectors: dict[str, Selector], kind: pa.DataType
) -> pa.Array:
    """Texts take several times the room as Python objects, so only a few pages are held as such."""
    parts = [pa.array([], kind)]
    for some in batched(pages, _PAGES_AT_ONCE):
        trees = (html_tree.parse(page.as_py() or "") for page in some)
        found = [
            {name: _apply_selector(tree, s) for name, s in selectors.items()}
            for tree in trees
        ]
        parts.append(pa.array(found, kind))
    return pa.concat_arrays(parts)


def _apply_selector(tree: Element, selector: Selector) -> list:
    matches = set(tree.iterfind(selector.path))
    return [selector.read(element) for element in tree.iter() if element in matches]


def _get_direct_text_nodes(element: Element) -> list[str]:
    return [text for text in (element.text, *(child.tail for child in element)) if text]


def _link(element: Element) -> dict[str, str | None]:
    return {
        "href": element.get("href"),
        "text": next(iter(_get_direct_text_nodes(element)), None),
    }


def _get_inner_tokens(element: Element) -> list[str]:
    return [
        token
        for child in element
        for text in child.itertext()
        if (token := text.strip())
    ]


def _extract_table_grids(path: str, tree: Element) -> list[list[tuple]]:
    tables = tree.findall(path)
    own_rows = {row for table in tables for row in table}
    numbers = {
        row: n for n, row in enumerate(filter(own_rows.__contains__, tree.iter("tr")))
    }
    return [
        [
            (numbers[row], cells.count(cells[0]), list(map(_get_first_token, cells)))
            for row, cells in table_grid.expand_table_spans(table)
            if cells
        ]
        for table in tables
    ]


def _get_first_token(cell: Element | None) -> str | None:
    texts = () if cell is None else cell.itertext()
    return next(filter(None, map(str.strip, texts)), None)

"""Expand an HTML table into a grid, resolving ``colspan`` and ``rowspan`` as a browser does."""

import re
from collections.abc import Iterator
from xml.etree.ElementTree import Element

# Maximum colspan and rowspan allowed by the HTML standard.
_MAX_COLUMNS = 1000
_MAX_ROWS = 65534

_LEADING_NUMBER = re.compile(r"[ \t\n\f]*\+?0*([0-9]{1,9})")


def expand_table_spans(
    table: Element,
) -> Iterator[tuple[Element, list[Element | None]]]:
    """Yield each direct child row with the cell covering each column, or None for a gap.

    A ``rowspan`` is clipped to its row group, and ``rowspan=0`` extends to the end of the group.
    When two cells overlap, the earlier one takes precedence.
    """
    active_spans: dict[int, tuple[Element, int]] = (
        {}
    )  # column index -> (cell, remaining rows)
    for row in table:
        if row.tag != "tr":
            active_spans = {}
            continue
        occupied, column = active_spans, 0
        for cell in row:
            while column in occupied:
                column += 1
            colspan = min(_parse_span(cell, "colspan") or 1, _MAX_COLUMNS)
            rowspan = min(_parse_span(cell, "rowspan"), _MAX_ROWS) or len(table)
            for i in range(column, column + colspan):
                occupied.setdefault(i, (cell, rowspan))
            column += colspan
        n_columns = max(occupied, default=-1) + 1
        yield row, [occupied[i][0] if i in occupied else None for i in range(n_columns)]
        active_spans = {
            i: (cell, n_rows - 1)
            for i, (cell, n_rows) in occupied.items()
            if n_rows > 1
        }


def _parse_span(cell: Element, attribute: str) -> int:
    match = _LEADING_NUMBER.match(cell.get(attribute, ""))
    return int(match[1]) if match else 1

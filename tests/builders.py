"""Builders for test input rows. All companies, figures and pages in the tests are synthetic."""

import os
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom import tables
from ledgerloom.jobs.relational import current_table
from ledgerloom.schemas import INPUT_SCHEMAS

FETCHED_AT = datetime(2013, 11, 8, 9, 30)
MARCH, JUNE = date(2013, 3, 31), date(2013, 6, 30)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of input table ``name``."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def get_dictionary_path() -> Path:
    """Return the path to the label dictionary, which is identical at every scale factor."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / "label_dictionary.parquet"


def write_inputs(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name in INPUT_SCHEMAS.keys() - {"label_dictionary"}:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    shutil.copyfile(get_dictionary_path(), data_dir / "label_dictionary.parquet")
    return str(data_dir)


def page(
    seq: int,
    kind: str,
    html: str | None,
    url: str = "https://x.example/",
    **request_fields,
) -> dict:
    return {
        "seq": seq,
        "kind": kind,
        "url": url,
        "html": html,
        "fetched_at": FETCHED_AT,
        **request_fields,
    }


def make_table_html(*rows: list[str], unit: str | None = "values in 000's") -> str:
    """Build the HTML for a statement or EPS page."""
    unit_html = (
        f'<table><tr><td class="bubblemiddle">Report ({unit})</td></tr></table>'
        if unit
        else ""
    )
    cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return f'{unit_html}<table class="ipos">{"".join(f"<tr>{row}</tr>" for row in cells)}</table>'


def document(seq: int, data: dict | None, **overrides) -> dict:
    """Build a raw quarterly income statement for ``X:A``, with amounts in thousands."""
    defaults = {"stock_symbol": "X:A", "duration": 1, "doc_type": 1, "mult": 1000.0}
    return {"seq": seq, **defaults, "data": data, **overrides}


def statement(seq: int, doc_type: int, amounts: dict, **overrides) -> dict:
    """Build a cleaned June-quarter statement for ``X:A``."""
    defaults = {"idx": 0, "stock_symbol": "X:A", "duration": 1, "quarter_ending": JUNE}
    return {
        "seq": seq,
        "doc_type": doc_type,
        **defaults,
        "amounts": amounts,
        **overrides,
    }


def price_line(
    seq: int, line_no: int, line: str | None, stock_symbol: str | None = "X:A"
) -> dict:
    metadata = {"seq": seq, "line_no": line_no, "fetched_at": FETCHED_AT}
    return {**metadata, "stock_symbol": stock_symbol, "line": line}


def feed_record(
    seq: int, kind: str | None, fetched_at: datetime = FETCHED_AT, **fields
) -> dict:
    return {
        "seq": seq,
        "pos": 0,
        "fetched_at": fetched_at,
        "kind": kind,
        str(kind): fields,
    }


def read_wide_by_company(inputs, warehouse):
    """Read the current wide table the same way reports do."""
    return current_table(tables.FULL_FINANCIALS, inputs, warehouse.snapshot())


def run(job, inputs, warehouse, **options) -> None:
    """Run a load job in its own transaction."""
    with warehouse.transaction() as transaction:
        job(inputs, transaction, **options)

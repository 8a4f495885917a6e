"""Order-insensitive comparison of query results with expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.schemas import INPUT_SCHEMAS


def connect(data_dir: str | Path, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB with a view per input table, using Arrow ``overrides`` where given."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS.keys() - overrides.keys():
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(records) -> list[tuple]:
    """Sort rows by their non-float values first, since floats may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
        ]
        return non_float_key, [
            value if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(records, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: pa.Table, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, types and rows match the result of ``sql`` on the input tables."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

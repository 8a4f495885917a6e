"""Integrity checks for the relational schema, whose constraints plain files do not enforce."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.schemas import WIDE_DATES

MAX_LENGTHS = {"catid": 64, "stock_symbol": 64, "name": 512}


@dataclass(frozen=True)
class TableConstraints:
    """A table's natural ``key``, ``required`` (non-null) key column and foreign keys."""

    key: tuple[str, ...]
    required: str | None = None
    references: Mapping[str, str] = field(default_factory=dict)


_COMPANY_FOREIGN_KEY = {"company_id": "companies"}
CONSTRAINTS = {
    "sectors": TableConstraints(("catid",), "catid"),
    "sector_edges": TableConstraints(
        ("parent_id", "child_id"),
        "child_id",
        {"parent_id": "sectors", "child_id": "sectors"},
    ),
    "companies": TableConstraints(
        ("stock_symbol",),
        "stock_symbol",
        {"sector_id": "sectors", "industry_id": "sectors"},
    ),
    "core_financials": TableConstraints(
        ("company_id", "period_ending", "duration"), references=_COMPANY_FOREIGN_KEY
    ),
    "full_financials": TableConstraints(
        ("company_id", *WIDE_DATES), references=_COMPANY_FOREIGN_KEY
    ),
    "daily_prices": TableConstraints(
        ("company_id", "date"), references=_COMPANY_FOREIGN_KEY
    ),
}


def find_violations(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per constraint violation. Each table's first column must be its unique id.

    Among rows with the same natural key, the one with the highest id is valid, and the others are
    reported with that id as ``kept_id``.
    """
    violations = (
        df
        for table_name in CONSTRAINTS
        for df in _find_table_violations(table_name, read_table)
    )
    return reduce(DataFrame.union, violations)


def _find_table_violations(
    table_name: str, read_table: Callable[[str], DataFrame]
) -> Iterator[DataFrame]:
    constraints = CONSTRAINTS[table_name]
    df = read_table(table_name)
    record_id = F.col(df.columns[0])

    def to_violations(
        invalid_rows: DataFrame,
        rule: str,
        column: str | None,
        kept_id: Column | None = None,
    ):
        return invalid_rows.select(
            F.lit(table_name).alias("source_table"),
            record_id.alias("record_id"),
            F.lit(rule).alias("rule"),
            F.lit(column).cast("string").alias("column_name"),
            F.lit(kept_id).cast("bigint").alias("kept_id"),
        )

    for column, parent_table in constraints.references.items():
        parent_ids = (parent_df := read_table(parent_table)).select(
            F.col(parent_df.columns[0]).alias(column)
        )
        orphans = df.dropna(subset=column).join(parent_ids, column, "left_anti")
        yield to_violations(orphans, "missing_reference", column)
    for column, max_length in MAX_LENGTHS.items():
        if column in df.columns:
            yield to_violations(
                df.filter(F.length(column) > max_length), "too_long", column
            )
    if constraints.required:
        yield to_violations(
            df.filter(F.col(constraints.required).isNull()),
            "null_key",
            constraints.required,
        )
        df = df.dropna(subset=constraints.required)

    duplicate_keys = (
        df.groupBy(*constraints.key)
        .agg(F.max(record_id).alias("kept_id"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    duplicates = lookup(df, duplicate_keys, constraints.key, "inner").filter(
        record_id < F.col("kept_id")
    )
    yield to_violations(duplicates, "repeated_key", None, F.col("kept_id"))

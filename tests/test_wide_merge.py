"""Tests for merging statements into the wide table, checked against sequential per-line updates."""

import random

from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import wide
from ledgerloom.schemas import AMOUNT_COLUMNS
from tests.builders import statement
from tests.comparison import sort_rows, rows

REVENUE, INCOME = "Total revenue", "Net income"


def build_wide_updates(table, dictionary, statements: list[dict]):
    delivered_df = wide.tag_source(
        table("period_statements", statements), wide.DELIVERED
    )
    return wide.to_wide_updates(delivered_df, dictionary)


def test_statement_produces_one_update_regardless_of_line_count(table, dictionary):
    record = statement(1, 1, {REVENUE: 1.0, INCOME: 2.0, "No Such Line": 3.0})
    assert build_wide_updates(table, dictionary, [record]).count() == 1


def test_merge_of_late_and_duplicate_statements_matches_sequential_updates(
    table, dictionary, warehouse
):
    lines_df = dictionary.lines.filter(F.col("column_name").isin(*AMOUNT_COLUMNS))
    column_by_name = dict(rows(lines_df, "display_name", "column_name"))
    rng = random.Random(5)
    statements = [
        statement(
            seq,
            rng.randint(1, 3),
            {
                name: rng.choice([None, float(seq)])
                for name in rng.sample(sorted(column_by_name), 30)
            },
            stock_symbol=f"X:{rng.randrange(8)}",
        )
        for seq in range(60)
    ]
    expected = {}
    for record in sorted(
        statements, key=lambda record: (record["doc_type"], record["seq"])
    ):
        amounts = {
            column_by_name[name]: value for name, value in record["amounts"].items()
        }
        expected.setdefault(record["stock_symbol"], {}).update(amounts)

    delivered = rng.sample(statements * 2, 120)
    with warehouse.transaction() as transaction:
        for batch in (delivered[start::3] for start in range(3)):
            transaction.upsert(
                tables.FULL_FINANCIALS, build_wide_updates(table, dictionary, batch)
            )
    merged_df = warehouse.read(tables.FULL_FINANCIALS)
    assert rows(merged_df, "stock_symbol", *AMOUNT_COLUMNS) == sort_rows(
        (symbol, *map(amounts.get, AMOUNT_COLUMNS))
        for symbol, amounts in expected.items()
    )


def test_row_with_per_field_stamps_takes_precedence_over_late_statements(
    table, dictionary, warehouse
):
    merge_rule = wide.MERGE_BY_SYMBOL
    empty_df = warehouse.read(tables.FULL_FINANCIALS, with_lineage=True)
    newer_df = merge_rule.apply(
        empty_df,
        build_wide_updates(table, dictionary, [statement(9, 1, {REVENUE: 9.0})]),
    )
    stamps = F.create_map(
        merge_rule.number(F.lit("total_revenue")), F.col("setters")[0]["stamp"]
    )
    null_setters = F.lit(None).cast(empty_df.schema["setters"].dataType)
    stored_df = newer_df.withColumns({"stamps": stamps, "setters": null_setters})
    late_statement = statement(1, 1, {REVENUE: 1.0, INCOME: 2.0})
    merged_df = merge_rule.apply(
        stored_df, build_wide_updates(table, dictionary, [late_statement])
    )
    assert rows(merged_df, "total_revenue", "net_income") == [(9.0, 2.0)]

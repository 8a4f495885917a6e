"""Tests for transforming raw documents into wide rows and statistics, with hand-calculated results."""

import pytest

from ledgerloom import tables
from ledgerloom.functions.literals import create_literal_df
from ledgerloom.functions.ratios import DERIVED_COLUMNS
from ledgerloom.operators import labels, statements, wide
from ledgerloom.operators.fundamentals import add_ranker_stats
from ledgerloom.operators.rekey import rekey_by_symbol
from ledgerloom.schemas import LABEL_RULE_SCHEMA
from ledgerloom.sources.inputs import Inputs
from tests.builders import JUNE, MARCH, document, statement
from tests.comparison import rows

INCOME_STATEMENT = {
    "Quarter:": ["Trend", "2nd", "1st"],
    "Quarter Ending:": ["6/30/2013", "3/31/2013"],
    "Total Revenue": ["$2,000", "$1,000"],
    "Net Income Applicable to": ["Common Shareholders", "$400", "($50)"],
}


def test_document_is_transposed_to_one_statement_per_period(table, dictionary):
    raw_df = table(
        "raw_statements", [document(1, INCOME_STATEMENT), document(2, {"Goodwill": []})]
    )
    renamed_df = statements.rename_labels(
        statements.validate_statements(raw_df, dictionary)
    )
    wide_df = wide.pivot_statements(
        statements.transpose_statements(renamed_df), dictionary
    )
    columns = [
        "quarter_ending",
        "quarter",
        "total_revenue",
        "shareholder_net_income",
        "goodwill",
    ]
    assert rows(wide_df, *columns) == [
        (MARCH, 1, 1e6, -5e4, None),
        (JUNE, 2, 2e6, 4e5, None),
    ]


def test_reject_reason_is_first_failed_validation(table, dictionary):
    cases = {
        "ok": {},
        "no_symbol": {"stock_symbol": None, "data": None},
        "too_few_documents": {"doc_type": None},
        "bad_type": {"duration": None, "data": None},
        "no_data": {"mult": None},
        "bad_date": {
            "data": INCOME_STATEMENT
            | {"Quarter Ending:": ["2/30/2013"], "Goodwill": ["N/A"]}
        },
        "bad_amount": {"data": INCOME_STATEMENT | {"Widgets": ["$1", None]}},
        "unknown_label": {"data": INCOME_STATEMENT | {"Widgets": ["$1"]}},
        "ragged": {"data": INCOME_STATEMENT | {"Goodwill": None}},
    }
    raw = [
        document(seq, INCOME_STATEMENT) | overrides
        for seq, overrides in enumerate(cases.values())
    ]
    validated_df = statements.validate_statements(
        table("raw_statements", raw), dictionary
    )
    assert rows(validated_df, "seq", "status") == list(enumerate(cases))
    rejects = rows(
        statements.statement_rejects(validated_df, "test"), "reason", "detail"
    )
    assert len(rejects) == len(cases) - 1
    assert ("unknown_label", "Widgets") in rejects


def test_untyped_documents_are_classified_by_position(table):
    untyped = [
        document(seq, None, doc_type=None, duration=9) for seq in range(10, 90, 10)
    ]
    raw_df = table(
        "raw_statements",
        [*reversed(untyped), document(15, None, duration=2, doc_type=3)],
    )
    assert rows(
        statements.classify_by_position(raw_df),
        "position",
        "role",
        "duration",
        "doc_type",
    ) == [
        (None, "statement", 2, 3),
        *((n, "statement", *slot) for n, slot in enumerate(statements.SLOTS, 1)),
        (7, "eps", None, None),
        (8, "eps", None, None),
    ]


def test_merge_prioritizes_statement_type_over_seq_and_preserves_omitted_line_items(
    table, dictionary, warehouse
):
    existing_row = {
        "row_id": 1,
        "company_id": 7,
        "quarter_ending": JUNE,
        "goodwill": 9.0,
        "inventory": 3.0,
    }
    incoming = [
        statement(1, 3, {"Net income": 5.0}),
        statement(2, 1, {"Net income": 4.0, "Total revenue": 1.0}, quarter_label="2nd"),
        statement(3, 1, {"Total revenue": 2.0, "Inventory": None}),
        statement(
            4,
            1,
            {"Net income": 20.0},
            duration=2,
            quarter_ending=None,
            period_ending=JUNE,
        ),
        statement(5, 1, {"Net income": 1.0}, stock_symbol="X:TWICE"),
        statement(6, 1, {"Net income": 1.0}, stock_symbol="x:a"),
    ]
    companies = [
        {"company_id": company_id, "stock_symbol": symbol}
        for company_id, symbol in [(7, "X:A"), (8, "X:TWICE"), (9, "X:TWICE")]
    ]
    resolved_df = wide.resolve_companies(
        table("period_statements", incoming), table("companies", companies)
    )
    accepted_df, rejects_df = wide.split_resolved(resolved_df, "test")
    imported_df = rekey_by_symbol(
        table("full_financials", [existing_row]), table("companies", companies)
    )
    target_df = warehouse.read(tables.FULL_FINANCIALS, with_lineage=True).unionByName(
        imported_df, allowMissingColumns=True
    )
    updates_df = wide.to_wide_updates(
        wide.tag_source(accepted_df, wide.DELIVERED), dictionary
    )
    merged_df = wide.MERGE_BY_SYMBOL.apply(target_df, updates_df)
    columns = [
        "period_ending",
        "quarter",
        "net_income",
        "total_revenue",
        "goodwill",
        "inventory",
    ]
    assert rows(merged_df, *columns) == [
        (None, 2, 5.0, 2.0, 9.0, None),
        (JUNE, None, 20.0, None, None, None),
    ]
    assert rows(rejects_df, "seq", "reason") == [
        (5, "ambiguous_company"),
        (6, "unknown_company"),
    ]


def test_pivot_preserves_double_precision(table, dictionary):
    amounts = {
        "Net income": 0.1 + 0.2,
        "Goodwill": 5e-324,
        "Inventory": 1.7976931348623157e308,
    }
    wide_df = wide.pivot_statements(
        table("period_statements", [statement(1, 1, amounts)]), dictionary
    )
    assert rows(wide_df, "net_income", "goodwill", "inventory") == [
        tuple(amounts.values())
    ]


def test_ranker_statistics(table):
    base_row = {
        "sales": 2000.0,
        "cost_of_goods_sold": 1200.0,
        "net_income": 400.0,
        "shareholder_net_income": 400.0,
        "eps": 0.8,
        "cash_and_equivalents": 600.0,
        "current_assets": 1350.0,
        "current_liabilities": 700.0,
        "short_term_debt": 100.0,
        "long_term_debt": 300.0,
        "operating_cash_flow": 600.0,
        "capital_expenditures": -100.0,
    }
    zero_divisor_row = base_row | {"long_term_debt": -100.0, "sales": 0.0, "eps": None}
    assert rows(
        add_ranker_stats(table("core_financials", [base_row, zero_divisor_row])),
        *DERIVED_COLUMNS
    ) == [
        (None, None, None, None, 600.0, 1.25, None),
        (500.0, 0.4, 0.2, 1.5, 200.0, 1.25, 0.25),
    ]


def test_closest_known_label_is_suggested_for_unknown_labels(table, dictionary):
    raw = [
        document(1, {"NET INCOME": [], "Goodwïll 😀": [], "Goodwill": []}),
        document(2, {"NET INCOME": [], "z" * 30: []}, stock_symbol=None),
    ]
    assert rows(
        labels.suggest_label_mappings(table("raw_statements", raw), dictionary)
    ) == [
        ("Goodwïll 😀", 1, 1, 3, "Goodwill"),
        ("NET INCOME", 2, 1, 0, "Net Income"),
        ("z" * 30, 1, 0, 29, None),
    ]


@pytest.mark.parametrize(
    ("kept", "inventory"), [("column_name != 'goodwill'", 2.0), ("false", None)]
)
def test_column_without_dictionary_entry_is_null(
    spark, small_dir, table, kept, inventory
):
    partial_dictionary = labels.LabelDictionary.load(
        Inputs(spark, small_dir)["label_dictionary"].filter(kept)
    )
    statements_df = table(
        "period_statements", [statement(1, 2, {"Goodwill": 1.0, "Inventory": 2.0})]
    )
    assert rows(
        wide.pivot_statements(statements_df, partial_dictionary),
        "goodwill",
        "inventory",
    ) == [(None, inventory)]


def test_new_line_item_is_validated_by_custom_label_rule(spark, table):
    entries = [
        {"label": name, "display_name": name, "column_name": name}
        for name in ("Filed", "By")
    ]
    rules_df = create_literal_df(
        spark, [("Filed", "date", 2), ("By", "text", 0)], LABEL_RULE_SCHEMA
    )
    raw = [
        document(1, {"Filed": ["on", "the", "6/30/2013"], "By": ["post"]}),
        document(2, {"Filed": ["on", "the", "$5"], "By": ["post"]}),
    ]
    dictionary = labels.LabelDictionary.load(
        table("label_dictionary", entries), rules_df
    )
    validated_df = statements.validate_statements(
        table("raw_statements", raw), dictionary
    )
    assert rows(validated_df, "seq", "status") == [(1, "ok"), (2, "bad_date")]

"""Tests for statement tables with blank, missing and spanning cells, using synthetic pages."""

import pytest

from ledgerloom.functions import html_tree, table_grid
from ledgerloom.operators import pages, statements
from ledgerloom.operators.grids import extract_statement_grid
from ledgerloom.sources.inputs import Inputs
from tests.builders import JUNE, MARCH, make_table_html, page
from tests.comparison import rows

UNIT_NOTE = "<table><td class=bubblemiddle>values in 000's</table>"
DATE_HEADER_ROW = "<tr><td>Period Ending:<td>Trend<td>6/30/2013<td>3/31/2013"


@pytest.mark.parametrize(
    ("markup", "grid"),
    [
        ("<tr><td colspan=2>a<td>b<tr><td>c", ["aab", "c"]),
        (
            "<td>a<td rowspan=3>b<td>c<tr><td>d<td>e<tr><tr><td>f<td>g",
            ["abc", "dbe", ".b", "fg"],
        ),
        ("<tr><td rowspan=0 colspan=2>a<td>b<tr><td>c<tr>", ["aab", "aac", "aa"]),
        (
            "<thead><tr><th rowspan=9>a</thead><tr><td rowspan=2>b<tbody><tr><td>c",
            ["a", "b", "c"],
        ),
        ("<tr><td>a<td rowspan=2>b<tr><td colspan=3>c<td>d", ["ab", "cbcd"]),
        (
            "<TD COLSPAN=' +02px'>a<td colspan=0>b<td colspan=-2 rowspan=x>c<tr><td>d",
            ["aabc", "d"],
        ),
        (f"<tr><td colspan={'9' * 5000}>a", ["a" * 1000]),
        ("<caption>x</caption><tr><td>a<table><tr><td>y</table><td>b", ["ab"]),
    ],
    ids=[
        "wide",
        "tall",
        "to the end",
        "row groups",
        "overlap",
        "odd numbers",
        "huge",
        "nested",
    ],
)
def test_span_expansion_matches_browser_layout(markup, grid):
    expanded = table_grid.expand_table_spans(
        html_tree.parse(f"<table>{markup}").find("table")
    )
    assert [
        "".join("." if c is None else c.text for c in cells) for _, cells in expanded
    ] == grid


def test_amounts_align_with_date_columns(table):
    html = f"""{UNIT_NOTE}<table class=ipos>
        <tr><td>Before the dates<td><td>$1<br>restated<td>($2)
        {DATE_HEADER_ROW}<td>2/30/2013
        <tr><td>Quarter:<td><td>2nd<td>1st
        <tr><td rowspan=2>Misc. Stocks<td><td>&nbsp;<td>$3<td>$99
        <tr><td colspan=2>$4<td>n/a
        <tr><td colspan=3>Heading
        <tr><td><td><td>$98
        <tr><td>Period Ending:<td><td>1/1/2000</table>
        <table class="ipos other">{DATE_HEADER_ROW}<tr><td>Other class<td><td>$97</table>
        <table class=ipos><tr><td>No dates<td>$96</table>
        <table class=ipos><tr><td>Quarter Ending:<td colspan=2>6/30/2013<tr><td>Goodwill<td>$5"""
    landed_pages = [
        page(1, "statement", html),
        page(2, "eps", html),
        page(3, "statement", None),
    ]
    grid_df = extract_statement_grid(table("landed_pages", landed_pages))
    assert rows(grid_df.drop("seq", "stock_symbol")) == [
        (0, 2, "Before the dates", JUNE, "$1", 1000.0),
        (0, 3, "Before the dates", MARCH, "($2)", -2000.0),
        (3, 2, "Misc Stocks", JUNE, None, None),
        (3, 3, "Misc Stocks", MARCH, "$3", 3000.0),
        (4, 2, "Misc Stocks", JUNE, "$4", 4000.0),
        (4, 3, "Misc Stocks", MARCH, "n/a", None),
        (5, 3, "Heading", MARCH, None, None),
        (10, 1, "Goodwill", JUNE, "$5", 5000.0),
        (10, 2, "Goodwill", JUNE, None, None),
    ]


def test_extracts_grid_from_page_rejected_as_ragged(table, dictionary):
    table_rows = [["Quarter Ending:", "6/30/2013", "3/31/2013"], ["Goodwill", "", "$7"]]
    request = {"stock_symbol": "X:A", "duration": 1, "doc_type": 2}
    pages_df = table(
        "landed_pages",
        [
            page(1, "statement", make_table_html(*table_rows), **request),
            page(2, "statement", make_table_html(*table_rows, unit=None), **request),
        ],
    )
    docs_df = pages.extract_raw_statements(pages.scrape_filings(pages_df))
    assert rows(statements.validate_statements(docs_df, dictionary), "status") == [
        ("ragged",)
    ]
    non_blank_df = extract_statement_grid(pages_df).dropna(subset="token")
    assert rows(non_blank_df, "seq", "period_end", "amount") == [
        (1, MARCH, 7000.0),
        (2, MARCH, None),
    ]


def test_grid_matches_valid_documents_without_shuffle(spark, small_dir, capsys):
    inputs = Inputs(spark, small_dir)
    docs_df = pages.extract_raw_statements(pages.scrape_filings(inputs["landed_pages"]))
    valid_df = statements.to_statements(
        statements.validate_statements(docs_df, inputs.dictionary)
    )
    amounts_df = valid_df.selectExpr(
        "seq", "nvl(quarter_ending, period_ending)", "explode(amounts)"
    )
    grid_df = extract_statement_grid(inputs["landed_pages"])
    joined_df = grid_df.join(inputs["label_dictionary"], "label")
    grid_amounts = set(rows(joined_df, "seq", "period_end", "display_name", "amount"))
    assert set() < set(rows(amounts_df.dropna())) < grid_amounts
    grid_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

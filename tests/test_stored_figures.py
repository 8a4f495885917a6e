"""Test that EPS values for synthetic pages are read from the warehouse when already loaded."""

from ledgerloom.jobs import statements
from tests.builders import make_table_html, page, run
from tests.comparison import rows


def make_eps_page(seq: int, eps: float) -> dict:
    html = make_table_html(["EPS", f"{eps}&nbsp;(6/30/2013)"])
    return page(seq, "eps", html, stock_symbol="X:A", page=seq)


def test_load_eps_figures_parses_only_new_pages(inputs, warehouse, plan_of):
    first = make_eps_page(1, 0.5)
    second = make_eps_page(2, 0.7)
    third = make_eps_page(3, 0.9)
    run(
        statements.load_statement_pages, inputs(landed_pages=[first, second]), warehouse
    )
    with warehouse.transaction() as transaction:
        loaded_df = statements.load_eps_figures(
            inputs(landed_pages=[first]), transaction
        )
        assert "Python" not in plan_of(loaded_df)
        assert rows(loaded_df, "page", "eps") == [(1, 0.5)]
        mixed_df = statements.load_eps_figures(
            inputs(landed_pages=[second, third]), transaction
        )
        assert rows(mixed_df, "page", "eps") == [(2, 0.7), (3, 0.9)]

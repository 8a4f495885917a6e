"""Test that statements parsed from synthetic pages are computed once for all target tables."""

from ledgerloom.jobs import financials
from tests.builders import make_table_html, page, run


def test_merge_pages_caches_parsed_statements(inputs, warehouse, monkeypatch):
    html = make_table_html(["Quarter Ending:", "6/30/2013"], ["Total Revenue", "$5"])
    landed = [page(1, "statement", html, stock_symbol="X:A", duration=1, doc_type=1)]
    cached_flags = []
    monkeypatch.setattr(
        financials, "_merge", lambda *args: cached_flags.append(args[2].is_cached)
    )
    run(financials.merge_pages, inputs(landed_pages=landed), warehouse)
    assert cached_flags == [True]

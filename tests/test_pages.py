"""Tests for record extraction from small synthetic pages with hand-computed expected results."""

from datetime import date

from ledgerloom.operators import fetch_lists, pages
from tests.builders import JUNE, MARCH, make_table_html, page
from tests.comparison import rows

SECTOR_URL = "https://market.example/finance?catid=us-T%3A57"
SECTOR_PAGE = """
<title>Oil - Gas - Example Site</title>
<div class="sfe-section"><a href="/finance?catid=us-T%3A5710">Drill...</a><a name="top"></a></div>
<div class="sfe-section wide"><a href="/finance?catid=us-AD">Look-alike</a></div>
<table id="main"><tr>
<td align="right"><a href="/finance?q=X:LOGO"><img src="logo.gif"></a>
<td align="right"><a href="/finance?q=X:ACME"> Acme &amp; Co<sup>new</sup>*</a>
<td><a href="/finance?q=X:SKIP">Wrong cell</a>
<td align="right"><span><a href="/finance?q=X:SKIP">Too deep</a></span>
</table>
<table><tr><td class="nav_b"><a href="https://market.example/next?a=1&amp;b=2">Next</a></table>
"""


def test_extracts_name_links_and_companies_from_sector_page(table):
    landed_df = table(
        "landed_pages",
        [page(1, "sector", SECTOR_PAGE, SECTOR_URL), page(2, "sector", None)],
    )
    listings_df = pages.scrape_listings(landed_df)
    assert rows(pages.extract_sector_names(listings_df)) == [(1, "T:57", "Oil - Gas")]
    assert rows(pages.extract_sector_links(listings_df), "parent_catid", "catid") == [
        ("T:57", "T:5710"),
    ]
    assert rows(pages.extract_companies(listings_df)) == [
        (1, 0, "X:LOGO", None, "T:57"),
        (1, 1, "X:ACME", " Acme & Co", "T:57"),
    ]
    assert rows(fetch_lists.pending_sector_urls(listings_df, landed_df)) == [
        ("https://market.example/finance?catid=us-T%3A5710", "sector"),
        ("https://market.example/next?a=1&b=2", "sector_next"),
    ]


def test_extracts_one_document_per_valid_statement_page(table):
    table_rows = [
        ["Quarter Ending:", "&nbsp;", "6/30/2013"],
        ["Operating Expenses"],
        ["Net Income", "$1"],
        ["Sales, General and Admin.", "", "<b> $300 </b>"],
        ["Net Income", "($50)"],
        ["Net Income Applicable to<br>Common Shareholders", "$400"],
    ]
    landed_pages = [
        page(1, "statement", make_table_html(*table_rows), duration=1),
        page(2, "statement", make_table_html(*table_rows, unit=None), duration=1),
        page(
            3,
            "statement",
            make_table_html(*table_rows, unit="values in 000,000's"),
            duration=1,
        ),
        page(4, "statement", make_table_html(["Heading only"]), duration=1),
    ]
    documents_df = pages.extract_raw_statements(
        pages.scrape_filings(table("landed_pages", landed_pages))
    )
    [document] = documents_df.collect()
    assert (document.seq, document.mult, document.period_ending_key) == (
        1,
        1000.0,
        "Quarter Ending:",
    )
    assert document.data == {
        "Quarter Ending:": ["6/30/2013"],
        "Sales, General and Admin": ["$300"],
        "Net Income": ["($50)"],
        "Net Income Applicable to": ["Common Shareholders", "$400"],
    }


def test_invalid_eps_values_are_rejected_without_dropping_valid_ones(table):
    html = make_table_html(
        ["Revenue", "1&nbsp;(3/31/2013)"],
        [
            "EPS",
            "-0.10&nbsp;(3/31/2013)",
            "abc&nbsp;(3/31/2012)",
            "0.25&nbsp;(3/31/2011)",
        ],
        ["EPS", "0.80&nbsp;(6/30/2013)", "N/A", "1&nbsp;(2/30/2013)", "0.70"],
    )
    filings_df = pages.scrape_filings(table("landed_pages", [page(1, "eps", html)]))
    assert rows(pages.extract_eps(filings_df), "period_ending", "eps") == [
        (date(2011, 3, 31), 0.25),
        (MARCH, -0.10),
        (JUNE, 0.80),
    ]
    assert rows(pages.eps_rejects(filings_df), "pos", "idx", "reason") == [
        (1, 1, "bad_amount"),
        (2, 2, "bad_date"),
    ]


def test_supports_custom_site_layout(table):
    html = '<table id="figures"><tr><td>Goodwill<td>$5</table>'
    layout = pages.SiteLayout(data_rows=".//table[@id='figures']//tr")
    filings_df = pages.scrape_filings(
        table("landed_pages", [page(1, "eps", html)]), layout=layout
    )
    assert rows(pages.extract_table_rows(filings_df)) == [(1, 0, 0, "Goodwill", "$5")]

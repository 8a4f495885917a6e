"""Extract records from stored web pages.

``scrape_listings`` and ``scrape_filings`` parse each page once. Every ``extract_*`` function is a
native projection of their result, so extraction needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import markup
from ledgerloom.functions.dates import bracketed_us_date
from ledgerloom.functions.numbers import plain_decimal, unit_multiplier
from ledgerloom.functions.urls import category_id, get_query_parameter
from ledgerloom.operators.projection import with_columns_evaluated_once
from ledgerloom.operators.quarantine import to_rejects
from ledgerloom.schemas import (
    ANNUAL,
    PERIOD_ENDING_LABEL,
    QUARTER_ENDING_LABEL,
    QUARTERLY,
)

LISTING_KINDS = ("home", "sector", "sector_next")
FILING_KINDS = ("statement", "eps")
EPS_ORDER = ("seq", "pos", "idx")


@dataclass(frozen=True)
class SiteLayout:
    """ElementTree paths that locate the data on each page."""

    top_sector_links: str = ".//div[@id='secperf']//a[@href]"
    child_sector_links: str = ".//div[@class='sfe-section']//a[@href]"
    company_links: str = ".//table[@id='main']//td[@align='right']/a[@href]"
    next_page_links: str = ".//td[@class='nav_b']//a[@href]"
    unit_notes: str = ".//td[@class='bubblemiddle']"
    data_tables: str = ".//table[@class='ipos']"
    data_rows: str = ".//table[@class='ipos']//tr"


DEFAULT_LAYOUT = SiteLayout()


def fingerprint_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its size and SHA-256 digest, for comparing copies of an archive."""
    size = F.octet_length("html").cast("bigint")
    return pages.withColumns(
        {"html_bytes": size, "html_sha256": F.sha2("html", 256)}
    ).drop("html")


def scrape_listings(
    pages: DataFrame,
    kinds: Sequence[str] = LISTING_KINDS,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Parse the title, sector links, company links and next-page link from each listing page."""
    html_fields = markup.extract_html_fields(
        F.col("html"),
        titles=markup.own_texts(".//title"),
        top_sectors=markup.links(layout.top_sector_links),
        child_sectors=markup.links(layout.child_sector_links),
        companies=markup.links(layout.company_links),
        next_pages=markup.links(layout.next_page_links),
    )
    kind = F.col("kind")
    parsed_df = pages.filter(kind.isin(*kinds)).withColumn("found", html_fields)
    sector_hrefs = F.when(kind == "home", F.col("found.top_sectors.href")).when(
        kind == "sector", F.col("found.child_sectors.href")
    )
    return parsed_df.select(
        "seq",
        "kind",
        "url",
        "fetched_at",
        F.when(kind == "sector", F.get(F.flatten("found.titles"), 0)).alias("title"),
        sector_hrefs.alias("sector_hrefs"),
        F.when(kind != "home", F.col("found.companies")).alias("company_links"),
        F.when(kind != "home", F.get("found.next_pages.href", 0)).alias("next_href"),
    )


def extract_sector_links(listings: DataFrame) -> DataFrame:
    """Return one row per sector link. Link text is abbreviated, so names come from page titles."""
    links = listings.select(
        "seq",
        F.when(F.col("kind") != "home", category_id(F.col("url"))).alias(
            "parent_catid"
        ),
        F.posexplode("sector_hrefs").alias("pos", "href"),
    )
    catid = category_id(F.col("href"))
    return links.select("seq", "pos", "parent_catid", catid.alias("catid"), "href")


def extract_sector_names(listings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each sector page's title without the site name, which follows the last ``" - "``."""
    return listings.filter(F.col("title").isNotNull()).select(
        "seq",
        category_id(F.col("url")).alias("catid"),
        F.regexp_extract("title", r"(?s)\A(.*) - ", 1).alias("name"),
        *passthrough_cols,
    )


def extract_companies(listings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per company link, with the sector of the page that lists it."""
    links = listings.select("*", F.posexplode("company_links").alias("pos", "link"))
    return links.select(
        "seq",
        "pos",
        get_query_parameter(F.col("link.href"), "q").alias("stock_symbol"),
        F.col("link.text").alias("name"),
        category_id(F.col("url")).alias("sector_catid"),
        *passthrough_cols,
    )


def scrape_filings(
    pages: DataFrame,
    kinds: Sequence[str] = FILING_KINDS,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Parse each statement or EPS page into request metadata, unit multiplier and table ``rows``.

    A row's tokens are its text nodes, so blank cells are skipped and a ``<br>`` splits a cell. The
    first token, with periods removed, is the label. Heading rows have no values and are dropped.
    """
    html_fields = markup.extract_html_fields(
        F.col("html"),
        notes=markup.own_texts(layout.unit_notes),
        rows=markup.inner_tokens_selector(layout.data_rows),
    )
    request_cols = ["seq", "kind", "stock_symbol", "duration", "doc_type", "page"]
    parsed_df = pages.filter(F.col("kind").isin(*kinds)).select(
        *request_cols, html_fields.alias("found")
    )
    table_rows = F.transform(
        F.filter("found.rows", lambda tokens: F.size(tokens) > 1),
        lambda tokens: F.struct(
            F.replace(tokens[0], F.lit(".")).alias("label"),
            F.slice(tokens, 2, F.size(tokens)).alias("tokens"),
        ),
    )
    multiplier = unit_multiplier(F.flatten("found.notes"))
    return parsed_df.select(
        *request_cols, multiplier.alias("mult"), table_rows.alias("rows")
    )


def extract_table_rows(filings: DataFrame) -> DataFrame:
    """Return one row per table value, indexed by table row (``pos``) and position in it (``idx``)."""
    return _explode_table_values(filings).drop("stock_symbol", "page")


def extract_multipliers(filings: DataFrame) -> DataFrame:
    """Return each statement page's multiplier in dollars per unit; 0 means the page has no data."""
    return filings.filter(F.col("kind") == "statement").select("seq", "mult")


def extract_raw_statements(filings: DataFrame) -> DataFrame:
    """Return one unvalidated document per statement page that has data.

    Duplicate labels are resolved by keeping the last occurrence.
    """
    reversed_labels = F.reverse(F.col("rows.label"))
    deduplicated_rows = F.filter(
        "rows",
        lambda row, pos: F.array_position("_from_end", row["label"])
        == F.size("rows") - pos,
    )
    date_label = F.when(F.col("duration") == QUARTERLY, QUARTER_ENDING_LABEL).when(
        F.col("duration") == ANNUAL, PERIOD_ENDING_LABEL
    )
    has_data = (
        (F.col("kind") == "statement") & (F.col("mult") != 0) & (F.size("rows") > 0)
    )
    return with_columns_evaluated_once(
        filings.filter(has_data), _from_end=reversed_labels
    ).select(
        "seq",
        "stock_symbol",
        "duration",
        "doc_type",
        date_label.alias("period_ending_key"),
        "mult",
        F.map_from_entries(deduplicated_rows).alias("data"),
    )


def extract_eps(filings: DataFrame) -> DataFrame:
    """Return each dated value in an ``EPS`` row, such as ``0.80 (6/30/2013)``, with its page."""
    valid_df = _parse_eps_values(filings).dropna(subset=["eps", "period_ending"])
    duration = F.lit(QUARTERLY).alias("duration")
    return valid_df.select(
        *EPS_ORDER, "stock_symbol", duration, "period_ending", "eps", "page"
    )


def eps_rejects(filings: DataFrame) -> DataFrame:
    """Return rejects for two-part values in ``EPS`` rows whose amount or date fails to parse."""
    invalid_df = _parse_eps_values(filings).filter(
        F.col("eps").isNull() | F.col("period_ending").isNull()
    )
    reason = F.when(F.col("eps").isNull(), "bad_amount").otherwise("bad_date")
    return to_rejects(invalid_df, "extract_eps", reason, detail=F.col("token"))


def _explode_table_values(filings: DataFrame) -> DataFrame:
    request_cols = ["stock_symbol", "page"]
    rows_df = filings.select(
        "seq", *request_cols, F.posexplode("rows").alias("pos", "row")
    )
    values_df = rows_df.select(
        "seq",
        "pos",
        "row.label",
        *request_cols,
        F.posexplode("row.tokens").alias("idx", "token"),
    )
    return values_df.select("seq", "pos", "idx", "label", "token", *request_cols)


def _parse_eps_values(filings: DataFrame) -> DataFrame:
    """Parse EPS values that consist of an amount and a date separated by a no-break space.

    Values without the separator are annual totals or blanks and are skipped.
    """
    parts = F.split("token", "\N{NO-BREAK SPACE}")
    values_df = _explode_table_values(filings.filter(F.col("kind") == "eps"))
    return with_columns_evaluated_once(
        values_df.filter((F.col("label") == "EPS") & (F.size(parts) == 2)),
        eps=plain_decimal(F.get(parts, 0)),
        period_ending=bracketed_us_date(F.get(parts, 1)),
    )

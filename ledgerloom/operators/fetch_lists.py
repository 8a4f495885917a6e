"""Build tables of pending URLs for a downloader to fetch. Nothing is downloaded here."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.urls import fill_template, ticker
from ledgerloom.operators.graph import shortest_hops, strongly_connected_components
from ledgerloom.schemas import DOC_TYPES, DURATIONS


@dataclass(frozen=True)
class SiteUrls:
    """The host of the sector listings, and URL templates for the other pages."""

    listing_host: str = "https://market.example"
    statement: str = (
        "https://filings.example/statement"
        "?periods=100&duration={duration}&type={doc_type}&ticker={ticker}"
    )
    eps: str = "https://filings.example/eps?ticker={ticker}&page={page}"
    prices: str = (
        "https://market.example/finance/historical?q={symbol}&startdate=Jan+1%2C+1970&output=csv"
    )


DEFAULT_SITE = SiteUrls()

# Request kind for price histories. Page requests use the kind of the requested page.
PRICE_KIND = "price"


def statement_urls(
    companies: DataFrame, pages: DataFrame, site: SiteUrls = DEFAULT_SITE
) -> DataFrame:
    """Return the unfetched URLs among each symbol's six statement pages and first EPS page."""
    requests = [
        _request_struct("statement", duration=duration, doc_type=doc_type)
        for duration, doc_type in product(DURATIONS, DOC_TYPES)
    ]
    requests.append(_request_struct("eps", page=1))
    candidates = _distinct_symbols(companies).select(
        "stock_symbol", F.inline(F.array(*requests))
    )
    statement_url = fill_template(
        site.statement,
        ticker=ticker(F.col("stock_symbol")),
        duration=F.col("duration"),
        doc_type=F.col("doc_type"),
    )
    url = F.when(F.col("kind") == "eps", _eps_url(site)).otherwise(statement_url)
    return _exclude_fetched(candidates.withColumn("url", url), pages).select(
        "stock_symbol", "url", "kind", "duration", "doc_type", "page"
    )


def price_urls(
    companies: DataFrame, price_lines: DataFrame, site: SiteUrls = DEFAULT_SITE
) -> DataFrame:
    """Return the price history URL for each symbol with no downloaded price lines."""
    missing_symbols = _distinct_symbols(companies).join(
        _distinct_symbols(price_lines), "stock_symbol", "left_anti"
    )
    return missing_symbols.withColumn(
        "url", fill_template(site.prices, symbol=F.col("stock_symbol"))
    )


def next_eps_urls(
    eps_records: DataFrame, pages: DataFrame, site: SiteUrls = DEFAULT_SITE
) -> DataFrame:
    """Return the next-page URL for each EPS page that had records, unless already fetched."""
    next_pages = eps_records.select(
        "stock_symbol", F.try_add("page", F.lit(1)).alias("page")
    )
    candidates = next_pages.dropna().distinct().withColumn("url", _eps_url(site))
    return _exclude_fetched(candidates, pages).select("stock_symbol", "page", "url")


def extract_page_links(listings: DataFrame, site: SiteUrls = DEFAULT_SITE) -> DataFrame:
    """Extract the links to crawl from listing pages as ``source_url``, ``url`` and ``kind``."""

    def link_struct(url: Column, kind: str) -> Column:
        return F.struct(url.alias("url"), F.lit(kind).alias("kind"))

    sector_links = F.transform(
        F.coalesce("sector_hrefs", F.array()),
        lambda href: link_struct(F.concat(F.lit(site.listing_host), href), "sector"),
    )
    links = F.array_append(sector_links, link_struct(F.col("next_href"), "sector_next"))
    return listings.select(F.col("url").alias("source_url"), F.inline(links)).dropna(
        subset="url"
    )


def pending_sector_urls(
    listings: DataFrame, pages: DataFrame, site: SiteUrls = DEFAULT_SITE
) -> DataFrame:
    """Return the sector and pagination URLs that are linked but not yet fetched."""
    return _exclude_fetched(
        extract_page_links(listings, site).select("url", "kind").distinct(), pages
    )


def compute_crawl_depths(
    listings: DataFrame, site: SiteUrls = DEFAULT_SITE
) -> DataFrame:
    """Compute the minimum hop count from a home page to every stored or linked listing URL."""
    links = extract_page_links(listings, site)
    hops = shortest_hops(
        links.select("source_url", "url"),
        listings.filter(F.col("kind") == "home").select("url"),
    )
    urls = (
        listings.select("url", F.lit(True).alias("landed"))
        .unionByName(links.select("url", F.lit(False).alias("landed")))
        .groupBy("url")
        .agg(F.bool_or("landed").alias("landed"))
    )
    return urls.join(hops.toDF("url", "hops"), "url", "left").select(
        "url", "hops", "landed"
    )


def link_cycles(
    sector_edges: DataFrame, listings: DataFrame, site: SiteUrls = DEFAULT_SITE
) -> DataFrame:
    """Group sectors and listing URLs into strongly connected components to detect cycles.

    Cycles would trap a crawler and double-count companies in a roll-up. Both graphs are processed
    in the same iterations. Nodes are strings, and each ``component`` is named after its first node.
    """

    def select_nodes(df: DataFrame, graph: str, *columns: str) -> DataFrame:
        node_structs = (
            F.when(F.isnotnull(name), F.struct(F.lit(graph), name)) for name in columns
        )
        return df.select(
            *(node.cast("struct<graph: string, name: string>") for node in node_structs)
        )

    edges = select_nodes(sector_edges, "sectors", "parent_id", "child_id").union(
        select_nodes(extract_page_links(listings, site), "pages", "source_url", "url")
    )
    return strongly_connected_components(
        edges, select_nodes(listings, "pages", "url")
    ).select(
        "node.graph",
        F.col("node.name").alias("node"),
        F.col("component.name").alias("component"),
        "component_size",
        "on_cycle",
    )


def _request_struct(
    kind: str,
    duration: int | None = None,
    doc_type: int | None = None,
    page: int | None = None,
) -> Column:
    params = {"duration": duration, "doc_type": doc_type, "page": page}
    return F.struct(
        F.lit(kind).alias("kind"),
        *(F.lit(value).cast("int").alias(name) for name, value in params.items()),
    )


def _eps_url(site: SiteUrls) -> Column:
    return fill_template(
        site.eps, ticker=ticker(F.col("stock_symbol")), page=F.col("page")
    )


def _distinct_symbols(df: DataFrame) -> DataFrame:
    return df.select("stock_symbol").dropna().distinct()


def _exclude_fetched(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    return candidates.join(pages.select("url").distinct(), "url", "left_anti")

"""Plans that extract data from the page archive and determine which pages to fetch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs import listings, refetches, statements
from ledgerloom.jobs.common import quarantine, run_job
from ledgerloom.jobs.relational import get_current_inputs
from ledgerloom.operators import coverage, fetch_lists, grids, pages
from ledgerloom.operators.directory import Directory, list_entities
from ledgerloom.operators.refetch import Budget
from ledgerloom.scratch import checkpoint
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse


def extract_sector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract parent-child links from home and sector pages, in page order."""
    landed_pages = Inputs(spark, data_dir)["landed_pages"]
    return pages.extract_sector_links(
        pages.scrape_listings(landed_pages, ["home", "sector"])
    )


def extract_sector_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sector's full name from its page title."""
    landed_pages = Inputs(spark, data_dir)["landed_pages"]
    return pages.extract_sector_names(pages.scrape_listings(landed_pages, ["sector"]))


def extract_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the companies listed on sector pages, including continuation pages."""
    landed_pages = Inputs(spark, data_dir)["landed_pages"]
    return pages.extract_companies(
        pages.scrape_listings(landed_pages, ["sector", "sector_next"])
    )


def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw value and its row label from the data tables on statement and EPS pages."""
    landed_pages = Inputs(spark, data_dir)["landed_pages"]
    return pages.extract_table_rows(pages.scrape_filings(landed_pages))


def extract_statement_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract statement amounts aligned to their dates, handling blank and spanning cells."""
    return grids.extract_statement_grid(Inputs(spark, data_dir)["landed_pages"])


def extract_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unit multiplier for the amounts on each statement page."""
    landed_pages = Inputs(spark, data_dir)["landed_pages"]
    return pages.extract_multipliers(pages.scrape_filings(landed_pages, ["statement"]))


def extract_raw_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each statement page's raw document as one row per value, without storing it."""
    landed_pages = Inputs(spark, data_dir)["landed_pages"]
    return _explode_tokens(
        pages.extract_raw_statements(pages.scrape_filings(landed_pages, ["statement"]))
    )


def extract_eps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract dated quarterly values from EPS pages and quarantine the unparseable ones."""
    landed_pages = Inputs(spark, data_dir)["landed_pages"]
    filings = checkpoint(pages.scrape_filings(landed_pages, ["eps"]))
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        quarantine(transaction, pages.eps_rejects(filings))
    return pages.extract_eps(filings).drop("page")


def load_sector_directory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge listing pages into the directory and return its sectors, edges and companies."""
    warehouse = run_job(listings.load_listings, spark, data_dir, warehouse_dir)
    return list_entities(Directory(*map(warehouse.read, tables.DIRECTORY)))


def load_statement_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append statement and EPS pages to their collections and return a row per document value."""
    warehouse = run_job(statements.load_statement_pages, spark, data_dir, warehouse_dir)
    return _explode_tokens(warehouse.read(tables.PAGE_DOCUMENTS))


def statement_urls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the URLs of statement pages and first EPS pages that have not been fetched yet."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return fetch_lists.statement_urls(inputs["companies"], inputs["landed_pages"])


def price_urls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the URLs of price histories that have not been downloaded yet."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return fetch_lists.price_urls(inputs["companies"], inputs["price_lines"])


def sector_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs of listing pages that are linked but missing from the archive."""
    inputs = Inputs(spark, data_dir)
    scraped_listings = pages.scrape_listings(inputs["landed_pages"])
    return fetch_lists.pending_sector_urls(scraped_listings, inputs["landed_pages"])


def next_eps_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next EPS page URL for each company whose last stored page contained values."""
    inputs = Inputs(spark, data_dir)
    eps_values = pages.extract_eps(
        pages.scrape_filings(inputs["landed_pages"], ["eps"])
    )
    return fetch_lists.next_eps_urls(eps_values, inputs["landed_pages"])


def trace_sector_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listing pages as reachable from the home page, missing or orphaned."""
    landed_pages = Inputs(spark, data_dir)["landed_pages"]
    return fetch_lists.compute_crawl_depths(
        checkpoint(pages.scrape_listings(landed_pages))
    )


def find_link_cycles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find cycles in the sector graph and in the link graph of listing pages."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    scraped_listings = pages.scrape_listings(inputs["landed_pages"]).drop(
        "title", "company_links"
    )
    return fetch_lists.link_cycles(inputs["sector_edges"], checkpoint(scraped_listings))


def plan_refetches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    budget_seconds: Budget = None,
) -> DataFrame:
    """Write a per-host refetch schedule for pages and prices, most likely to have changed first."""
    job = partial(refetches.plan_refetches, budget_seconds=budget_seconds)
    schedule = run_job(job, spark, data_dir, warehouse_dir).read(
        tables.REFETCH_SCHEDULE
    )
    return schedule.drop("kind", "stock_symbol", "duration", "doc_type", "page")


def allocate_crawl_budget(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    budget_seconds: Budget = None,
) -> DataFrame:
    """Estimate each URL's change rate and allocate each host's daily request budget accordingly."""
    job = partial(refetches.share_budget, budget_seconds=budget_seconds)
    fetch_rates = run_job(job, spark, data_dir, warehouse_dir).read(tables.FETCH_RATES)
    return fetch_rates.drop("stock_symbol", "duration", "doc_type", "page")


def page_refetch_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the latest usable fetch of each URL and return change counts per page."""
    landed_pages = Inputs(spark, data_dir)["landed_pages"]
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        transaction.replace(tables.LATEST_PAGES, coverage.latest_pages(landed_pages))
        change_counts = coverage.page_refetch_changes(landed_pages)
    return change_counts


def _explode_tokens(documents: DataFrame) -> DataFrame:
    header_columns = [name for name in documents.columns if name != "data"]
    line_items = documents.select(
        *header_columns, F.explode("data").alias("label", "tokens")
    )
    return line_items.select(
        *header_columns, "label", F.posexplode("tokens").alias("idx", "token")
    )

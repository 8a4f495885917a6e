"""Load sector and company listings from stored pages."""

from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs.common import upsert_table, register_new_rows, quarantine
from ledgerloom.operators import pages
from ledgerloom.operators.directory import LISTING, build_directory_updates
from ledgerloom.operators.quarantine import to_rejects
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Transaction


def load_listings(inputs: Inputs, transaction: Transaction) -> None:
    """Merge the sector links, sector names and companies on listing pages into the directory.

    Previously loaded pages are not reparsed, and a late-arriving page never overwrites newer data.
    """
    listing_pages = inputs["landed_pages"].filter(
        F.col("kind").isin(*pages.LISTING_KINDS)
    )
    scraped = transaction.share(
        pages.scrape_listings(register_new_rows(transaction, "listings", listing_pages))
    )
    links = pages.extract_sector_links(scraped)
    names = pages.extract_sector_names(scraped, "fetched_at").withColumn(
        "pos", F.lit(0)
    )
    companies = pages.extract_companies(scraped, "fetched_at")

    catid_is_null = F.col("catid").isNull()
    symbol_is_null = F.col("stock_symbol").isNull()
    quarantine(
        transaction,
        to_rejects(
            links.filter(catid_is_null),
            "extract_sector_links",
            "null_key",
            detail=F.col("href"),
        ),
        to_rejects(
            names.filter(catid_is_null),
            "extract_sector_names",
            "null_key",
            detail=F.col("name"),
        ),
        to_rejects(
            companies.filter(symbol_is_null),
            "extract_companies",
            "null_key",
            detail=F.col("name"),
        ),
    )
    updates = build_directory_updates(
        LISTING,
        names.filter(~catid_is_null),
        links.filter(~catid_is_null),
        companies.filter(~symbol_is_null),
    )
    for table, rows in zip(tables.DIRECTORY, updates):
        upsert_table(inputs, transaction, table, rows)

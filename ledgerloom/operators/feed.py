"""Route the mixed feed of scraped records by kind and convert the records to table updates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import hour_start
from ledgerloom.operators.directory import FEED, Directory, build_directory_updates
from ledgerloom.operators.merge import ARRIVAL_ORDER, LatestFields
from ledgerloom.operators.quarantine import to_rejects
from ledgerloom.schemas import CORE_KEY, CORE_VALUES, PRICE_KEY

# Required non-null fields for each record kind. The first field is the entity key.
KEY_FIELDS = {
    "sector": ("catid",),
    "company": ("stock_symbol",),
    "core": CORE_KEY,
    "statement": ("stock_symbol",),
    "eps": ("stock_symbol",),
    "price": PRICE_KEY,
}

# Statement and EPS records are only stored, so they do not create companies.
KINDS_THAT_CREATE_COMPANIES = ("company", "core", "price")

MERGE_CORE = LatestFields(CORE_KEY, CORE_VALUES)


def route_items(feed: DataFrame) -> DataFrame:
    """Add ``route`` (the record's kind, ``unknown_kind`` or ``null_key``) and ``entity_key``."""
    entity_key = F.coalesce(*map(_entity_key, KEY_FIELDS))
    route = (
        F.when(F.col("entity_key").isNotNull(), F.col("kind"))
        .when(F.col("kind").isin(*KEY_FIELDS), "null_key")
        .otherwise("unknown_kind")
    )
    return feed.withColumn("entity_key", entity_key).withColumn("route", route)


def select_records(feed: DataFrame, kind: str) -> DataFrame:
    """Select the valid records of one kind and flatten that kind's struct into columns."""
    return feed.filter(_is_valid_record(kind)).select(
        *ARRIVAL_ORDER, "fetched_at", f"{kind}.*"
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Return rejects for records with an unknown kind or a null key."""
    unroutable = route_items(feed).filter(F.col("entity_key").isNull())
    return to_rejects(unroutable, "route_items", F.col("route"), detail=F.col("kind"))


def referenced_symbols(feed: DataFrame) -> DataFrame:
    """Return the ``stock_symbol`` of every valid record that references a company."""
    company_records = route_items(feed).filter(F.col("route") != "sector")
    return company_records.select(F.col("entity_key").alias("stock_symbol")).dropna()


def hourly_activity(routed: DataFrame) -> DataFrame:
    """Count deduplicated records per clock hour and route, including rejects."""
    return (
        routed.select(
            *ARRIVAL_ORDER, hour_start(F.col("fetched_at")).alias("hour_start"), "route"
        )
        .distinct()
        .groupBy("hour_start", "route")
        .agg(F.count("*").alias("n_records"), F.max("seq").alias("last_seq"))
    )


def sector_names(feed: DataFrame) -> DataFrame:
    """Return the sector records that include a name field, even if its value is null."""
    return _sector_field_updates(feed, "name")


def directory_updates(feed: DataFrame) -> Directory:
    """Build sector, edge and company updates, including keys that the feed only references."""
    symbol = F.coalesce(*map(_entity_key, KINDS_THAT_CREATE_COMPANIES))
    return build_directory_updates(
        FEED,
        names=sector_names(feed),
        links=_sector_field_updates(feed, "parent_catid"),
        listings=select_records(feed, "company"),
        other_catids=select_records(feed, "sector").select("catid"),
        other_symbols=feed.select(symbol.alias("stock_symbol")),
    )


def core_updates(feed: DataFrame) -> DataFrame:
    """Convert partial core statements to ``MERGE_CORE`` updates. Unknown fields are ignored."""

    def to_cell(entry: Column) -> Column:
        field_number = MERGE_CORE.number(entry["key"])
        return F.struct(field_number.alias("field"), entry["value"].alias("value"))

    cells = F.transform(F.coalesce(F.map_entries("fields"), F.array()), to_cell)
    return select_records(feed, "core").select(
        *CORE_KEY, *ARRIVAL_ORDER, cells.alias("cells")
    )


def price_updates(feed: DataFrame) -> DataFrame:
    """Convert price records to updates for the price table."""
    return select_records(feed, "price").withColumn("source", F.lit(FEED))


def _is_valid_record(kind: str) -> Column:
    not_null_checks = (F.col(kind)[field].isNotNull() for field in KEY_FIELDS[kind])
    return reduce(and_, not_null_checks, F.col("kind") == kind)


def _entity_key(kind: str) -> Column:
    return F.when(_is_valid_record(kind), F.col(kind)[KEY_FIELDS[kind][0]])


def _sector_field_updates(feed: DataFrame, field: str) -> DataFrame:
    records_with_field = select_records(feed, "sector").filter(
        F.map_contains_key("fields", field)
    )
    return records_with_field.select(
        *ARRIVAL_ORDER, "fetched_at", "catid", F.col("fields")[field].alias(field)
    )

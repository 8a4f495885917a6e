"""Plans over the company directory and the sector graph."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.relational import get_current_inputs
from ledgerloom.operators import companies, feed, sectors, symbols
from ledgerloom.operators.fundamentals import latest_annual_statements
from ledgerloom.operators.wide import unpivot_amounts


def company_sectors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each company with its sector and industry."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return companies.company_sectors(inputs["companies"], inputs["sectors"])


def company_core_financials(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each company to its compact statements."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return companies.join_company_rows(inputs["companies"], inputs["core_financials"])


def company_full_financials(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each company to its wide statements, unpivoted to one row per amount."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return unpivot_amounts(
        companies.join_company_rows(inputs["companies"], inputs["full_financials"])
    )


def company_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each company to its daily prices."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return companies.join_company_rows(inputs["companies"], inputs["daily_prices"])


def financial_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each company's quarterly and annual statements, numbered in date order."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return companies.financial_history(inputs["companies"], inputs["core_financials"])


def ticker_collisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find symbols that share an unprefixed ticker and would get the same fetched statements."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return companies.ticker_collisions(inputs["companies"])


def link_duplicate_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster likely duplicate company rows by shared symbols and names."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return companies.link_duplicate_companies(inputs["companies"])


def suggest_symbol_repairs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each unmatched landed symbol with its closest known symbol and the candidate count."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    landing_tables = (
        "landed_pages",
        "raw_statements",
        "period_statements",
        "price_lines",
    )
    sources = [
        *(inputs[name] for name in landing_tables),
        feed.referenced_symbols(inputs["feed_records"]),
    ]
    return symbols.suggest_symbol_repairs(inputs["companies"], *sources)


def sector_relatives(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each sector's direct children and direct parents."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return sectors.sector_relatives(inputs["sectors"], inputs["sector_edges"])


def reachable_sectors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every sector reachable from the top level, with its depth."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return sectors.reachable_sectors(inputs["sectors"], inputs["sector_edges"])


def sector_closure(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all ancestor-descendant pairs (the transitive closure), with cycles flagged."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return sectors.sector_closure(inputs["sector_edges"])


def sector_financial_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up company counts and latest annual financials by sector, counting each company once."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    annual_statements = latest_annual_statements(inputs["core_financials"])
    return sectors.sector_financial_rollup(
        inputs["sectors"],
        inputs["sector_edges"],
        inputs["companies"],
        annual_statements,
    )

"""Data quality plans that detect invalid, inconsistent or missing values."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.relational import get_current_inputs
from ledgerloom.operators import (
    coverage,
    feed,
    prices,
    quality,
    quarantine,
    statements,
    wide,
)
from ledgerloom.operators.constraints import find_violations
from ledgerloom.sources.inputs import Inputs


def check_accounting_identities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the wide statements whose totals do not match their components."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return quality.check_accounting_identities(inputs["full_financials"])


def check_relational_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the rows that violate foreign key, natural key or string length constraints."""
    return find_violations(
        get_current_inputs(spark, data_dir, warehouse_dir).__getitem__
    )


def reconcile_quarters_to_years(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that each fiscal year's flow metrics equal the sum of its four quarters."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return quality.reconcile_quarters_to_years(inputs["core_financials"])


def compare_core_to_wide(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the values that differ between the core and wide financials tables."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return quality.compare_core_to_wide(
        inputs["core_financials"], inputs["full_financials"]
    )


def summarize_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize what the document, statement, price and feed loads would quarantine (dry run)."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    validated = statements.validate_statements(
        inputs["raw_statements"], inputs.dictionary
    )
    resolved = wide.resolve_companies(inputs["period_statements"], inputs["companies"])
    _, unresolved = wide.split_resolved(resolved, "transfer_statements")
    return quarantine.summarize_rejects(
        statements.statement_rejects(validated, "validate_raw_statements")
        .union(unresolved)
        .union(prices.price_rejects(inputs["price_lines"]))
        .union(feed.feed_rejects(inputs["feed_records"]))
    )


def detect_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items that were reported more than once with different values."""
    return quality.detect_restatements(Inputs(spark, data_dir)["period_statements"])


def detect_unit_errors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the statements that were probably parsed with the wrong unit multiplier."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return quality.detect_unit_errors(inputs["core_financials"])


def history_gaps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find gaps in the quarterly, annual and price histories that need a refetch."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return coverage.history_gaps(inputs["core_financials"], inputs["daily_prices"])


def company_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the coverage and freshness of each company's fetched and stored data."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return coverage.company_coverage(
        inputs["companies"],
        pages=inputs["landed_pages"],
        raw=inputs["raw_statements"],
        core=inputs["core_financials"],
        wide=inputs["full_financials"],
        prices=inputs["daily_prices"],
    )

"""Plans that fit a model on the input tables and score those same tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.relational import get_current_inputs
from ledgerloom.models import (
    anomalies,
    company_sector,
    peer_groups,
    sales_forecast,
    statement_type,
)
from ledgerloom.sources.inputs import Inputs


def similar_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each company's five nearest neighbors by margins."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return peer_groups.find_similar_companies(inputs["core_financials"])


def cluster_company_profiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster companies into six peer groups by their margins."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return peer_groups.cluster_company_profiles(inputs["core_financials"])


def learn_statement_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled documents and predict each document's statement type from its content."""
    return statement_type.predict_statement_type(
        Inputs(spark, data_dir)["raw_statements"]
    )


def predict_company_sector(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on the financials of companies with a known sector and predict each company's sector."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return company_sector.predict_company_sector(
        inputs["companies"], inputs["core_financials"]
    )


def forecast_quarterly_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast sales one quarter ahead for the holdout year, with actuals and a naive baseline."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return sales_forecast.forecast_quarterly_sales(inputs["core_financials"])


def score_statement_anomalies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank all wide statements by anomaly score, each with the line item to review first."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return anomalies.score_statement_anomalies(
        inputs["full_financials"], inputs["companies"]
    )

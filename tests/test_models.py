"""Tests for held-out model accuracy and for behaviour with little or no training data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.models import anomalies, company_sector, sales_forecast, statement_type
from ledgerloom.plans import models
from ledgerloom.plans.common_sql import QUARTERS
from ledgerloom.sources.inputs import Inputs
from tests.builders import JUNE, document
from tests.comparison import assert_same_rows, connect, rows


def test_statement_type_classifier_is_accurate_on_held_out_data(spark, small_dir):
    predictions = models.learn_statement_type(spark, small_dir).toPandas()
    held_out = predictions[predictions.split == "test"]
    assert len(held_out) >= 20 and predictions.predicted_type.isin([1, 2, 3]).all()
    assert (held_out.predicted_type == held_out.doc_type).mean() >= 0.95


def test_statement_type_classifier_fits_on_training_rows_only(table):
    training_docs = [
        document(1, {"Cash": []}, doc_type=3),
        document(2, {"Stock": []}, doc_type=2),
    ]
    non_training_docs = [
        document(5, {"Cash": [], "New": []}, doc_type=1),
        document(6, {"Stock": []}, doc_type=9),
    ]

    def predict(documents: list[dict]) -> list[tuple]:
        predictions_df = statement_type.predict_statement_type(
            table("raw_statements", documents)
        )
        return rows(predictions_df.where("seq >= 5"), "split", "predicted_type")

    assert predict(training_docs + non_training_docs) == [
        ("test", 3),
        ("unlabelled", 2),
    ]
    assert predict(non_training_docs) == [("test", None), ("unlabelled", None)]


def test_sector_classifier_beats_majority_class_baseline(spark, large_dir):
    predictions = models.predict_company_sector(spark, large_dir).toPandas()
    training = predictions[predictions.split == "train"]
    held_out = predictions[predictions.split == "test"]
    baseline_accuracy = (held_out.sector_id == training.sector_id.mode()[0]).mean()
    assert predictions.predicted_sector_id.isin(training.sector_id).all()
    assert (
        held_out.predicted_sector_id == held_out.sector_id
    ).mean() >= baseline_accuracy + 0.4


@pytest.mark.parametrize("known_sector", [4, None])
def test_sales_only_companies_get_a_sector_if_any_label_exists(table, known_sector):
    companies_df = table(
        "companies", [{"company_id": 1, "sector_id": known_sector}, {"company_id": 2}]
    )
    annual_rows = [
        {"company_id": n, "duration": 2, "period_ending": JUNE, "sales": 5.0}
        for n in (1, 2)
    ]
    predictions_df = company_sector.predict_company_sector(
        companies_df, table("core_financials", annual_rows)
    )
    assert rows(predictions_df, "predicted_sector_id") == [(known_sector,)] * 2


@pytest.mark.parametrize("block_sectors", [1, 4, 256])
def test_sector_prediction_is_independent_of_block_size(table, block_sectors):
    training_ids = [n for n in range(1, 25) if n % 5]
    companies_df = table(
        "companies", [{"company_id": n, "sector_id": 100 + n} for n in training_ids]
    )
    base_row = {"duration": 2, "period_ending": JUNE, "sales": 25.0}
    annual_rows = [
        {**base_row, "company_id": n, "net_income": float(n)} for n in training_ids
    ]
    predictions_df = company_sector.predict_company_sector(
        companies_df, table("core_financials", annual_rows), block_sectors
    )
    assert rows(predictions_df, "company_id", "predicted_sector_id") == [
        (n, 100 + n) for n in training_ids
    ]


def test_sales_forecast_beats_naive_baseline(spark, large_dir):
    forecast_df = models.forecast_quarterly_sales(spark, large_dir)
    expected = connect(large_dir).sql(f"""
        SELECT company_id, period_ending, sales, lag(sales) OVER earlier FROM {QUARTERS}
        WHERE sales > 0 WINDOW earlier AS (PARTITION BY company_id ORDER BY period_ending)
        QUALIFY period_ending >= '2013-01-01' AND row_number() OVER earlier > 5
    """)
    assert_same_rows(rows(forecast_df.drop("forecast_sales")), expected.fetchall())
    forecasts = forecast_df.toPandas()
    errors = (
        forecasts[["forecast_sales", "naive_sales"]].div(forecasts.actual_sales, axis=0)
        - 1
    )
    model_error, naive_error = errors.abs().median()
    assert (forecasts.forecast_sales > 0).all() and model_error <= 0.6 * naive_error


def test_sales_forecast_has_no_target_leakage(spark, small_dir):
    core_df = Inputs(spark, small_dir)["core_financials"]
    is_recent = F.col("period_ending") >= JUNE
    perturbed_df = core_df.withColumn(
        "sales", F.col("sales") * F.when(is_recent, 3).otherwise(1)
    )
    before, after = (
        rows(
            sales_forecast.forecast_quarterly_sales(df).where(
                F.col("period_ending") <= JUNE
            ),
            "company_id",
            "period_ending",
            "forecast_sales",
        )
        for df in (core_df, perturbed_df)
    )
    assert_same_rows(after, before)


def test_short_history_with_unit_error_uses_seasonal_forecast(table):
    quarter_ends = [
        date(year, month, 28) for year in (2011, 2012, 2013) for month in (3, 6, 9, 12)
    ][3:9]
    quarters = [
        {
            "row_id": n,
            "company_id": 1,
            "duration": 1,
            "period_ending": end,
            "sales": sales,
        }
        for n, (end, sales) in enumerate(
            zip(quarter_ends, [100.0, 150.0, 100.0, 100.0, 110_000.0, 1.0])
        )
    ]
    forecast_df = sales_forecast.forecast_quarterly_sales(
        table("core_financials", quarters)
    )
    assert rows(forecast_df, "forecast_sales") == [(pytest.approx(165.0),)]


@pytest.mark.parametrize("n_companies", [1, 1000])
def test_tenfold_seasonal_peak_is_forecast_regardless_of_sample_size(
    table, n_companies
):
    quarter_ends = [
        date(year, month, 28) for year in range(2010, 2014) for month in (3, 6, 9, 12)
    ][2:13]
    quarters = [
        {"company_id": company_id, "duration": 1, "period_ending": end}
        | {"sales": 1000.0 if end.month == 3 else 100.0}
        for company_id in range(n_companies)
        for end in quarter_ends
    ]
    forecast_df = sales_forecast.forecast_quarterly_sales(
        table("core_financials", quarters)
    )
    assert rows(forecast_df.select("forecast_sales").distinct()) == [
        (pytest.approx(1000.0),)
    ]


def test_peer_groups_have_low_within_cluster_variance(spark, large_dir):
    profiles = (
        models.cluster_company_profiles(spark, large_dir)
        .toPandas()
        .set_index("company_id")
    )
    centroids = profiles.groupby("cluster_id").mean()
    points = profiles.drop(columns="cluster_id").to_numpy()
    labels = profiles.cluster_id.to_numpy()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_injected_anomalies_rank_highest(table):
    rng = np.random.default_rng(4)
    statements = []
    for row_id in range(600):
        scale = 10.0 ** (3 + row_id % 50 % 4)
        revenue, cost, equity, liabilities = (
            scale * rng.uniform(low, low + 1) for low in (3, 1, 2, 2)
        )
        statements.append(
            {
                "row_id": row_id,
                "company_id": row_id % 50,
                "total_revenue": revenue,
                "cost_of_revenue": cost,
                "gross_profit": revenue - cost,
                "total_equity": equity,
                "total_liabilities": liabilities,
                "total_assets": equity + liabilities,
            }
        )
    # Deliberately corrupt three statements.
    statements[10]["total_assets"] *= 1.05
    statements[20] |= {
        name: 1000 * v for name, v in statements[20].items() if isinstance(v, float)
    }
    statements[30] = {"row_id": 30, "company_id": 30}

    scored_df = anomalies.score_statement_anomalies(
        table("full_financials", statements), table("companies", [])
    )
    ranking = rows(scored_df, "review_rank", "row_id", "line")
    assert [row[0] for row in ranking] == list(range(1, 601))
    top_anomalies = {row_id: line for _, row_id, line in ranking[:2]}
    assert top_anomalies[20] == "statement_size"
    assert top_anomalies[10] in ("total_assets", "total_equity", "total_liabilities")
    assert ranking[-1] == (600, 30, None)


def test_sector_scoring_plan_uses_salting_and_partial_aggregation(table, plan_of):
    companies_df = table("companies", [{"company_id": 1, "sector_id": 7}])
    annual_row = {"company_id": 1, "duration": 2, "period_ending": JUNE, "sales": 25.0}
    predictions_df = company_sector.predict_company_sector(
        companies_df, table("core_financials", [annual_row])
    )
    plan = plan_of(predictions_df)
    assert "partial_max(best#" in plan and "_salt#" in plan
    assert rows(predictions_df, "predicted_sector_id") == [(7,)]

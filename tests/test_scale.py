"""Tests for the physical plan properties that determine scalability on a cluster."""

import os
import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerloom import scratch
from ledgerloom.operators import companies, wide
from ledgerloom.operators.ordering import with_row_number
from ledgerloom.plans import pages, prices, statements
from ledgerloom.schemas import BIGINT, make_schema
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Table
from tests.comparison import rows
from tests.settings import changed_settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize(
    "join",
    [
        lambda facts_df, companies_df: wide.resolve_companies(
            facts_df.drop("company_id"), companies_df
        ),
        lambda facts_df, companies_df: companies.join_company_rows(
            companies_df, facts_df.drop("stock_symbol")
        ),
    ],
    ids=["lookup of grouped keys", "owners with their rows"],
)
def test_aqe_splits_skewed_join_partition(spark, plan_of, join):
    key_exprs = ["owner AS company_id", "string(owner) AS stock_symbol"]
    companies_df = (
        spark.range(500).toDF("owner").selectExpr(*key_exprs, "'name' AS name")
    )
    facts_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS owner", "md5(string(id)) AS text"
    )
    with changed_settings(spark, SKEW_JOIN_CONF):
        joined_df = join(facts_df.selectExpr(*key_exprs, "text"), companies_df)
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)


def test_price_indicators_deduplicates_before_shuffle_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(prices.price_indicators(spark, small_dir))
    assert "row_number(), 1, Partial" in plan
    assert (
        "ReadSchema: struct<row_id:bigint,company_id:bigint,date:date,close:double>"
        in plan
    )


def test_page_extraction_pushes_down_filter_and_parses_once_without_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(pages.extract_raw_statements(spark, small_dir))
    assert "EqualTo(kind,statement)" in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_transpose_avoids_python_udfs_and_single_partition_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(statements.transpose_statements(spark, small_dir))
    assert "Python" not in plan and "SinglePartition" not in plan


def test_task_retries_do_not_affect_output(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def inject_task_failure(df: DataFrame) -> DataFrame:
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    numbered_df = with_row_number(
        inject_task_failure(spark.range(100, numPartitions=2)), [], ["id"], "n"
    )
    table = Table("numbered", make_schema(id=BIGINT, n=BIGINT))
    with warehouse.transaction() as transaction:
        transaction.replace(table, inject_task_failure(numbered_df))
    assert rows(warehouse.read(table)) == [(n, n + 1) for n in range(100)]


def test_transpose_scans_data_column_once_and_computes_row_number_once(
    spark, small_dir, plan_of
):
    plan = plan_of(statements.transpose_statements(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*data#", plan)) == 1
    assert plan.count("Window [row_number()") == 1


def test_financial_history_checkpoints_only_key_columns(spark, small_dir, plan_of):
    inputs = Inputs(spark, small_dir)
    plan = plan_of(
        companies.financial_history(inputs["companies"], inputs["core_financials"])
    )
    checkpoints = re.findall(r"Scan ExistingRDD\[.*", plan)
    assert checkpoints and not any("sales" in scan for scan in checkpoints)


def test_pivot_statements_avoids_json_serialization(spark, small_dir, plan_of):
    inputs = Inputs(spark, small_dir)
    assert "json" not in plan_of(
        wide.pivot_statements(inputs["period_statements"], inputs.dictionary)
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_materialized_cleans_up_only_its_own_files(spark):
    persistent_df = scratch.materialize(spark.range(3))
    entries_before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    with scratch.materialized(persistent_df) as temp_df:
        assert temp_df.count() == 3
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == entries_before


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_bounds_size_estimate_across_iterative_self_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(12):
        df = scratch.checkpoint(df.join(df, "id").join(df, "id"))
        assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**129
    assert rows(df) == [(0,), (1,), (2,)]

"""Warehouse-level plans for importing, refreshing and publishing tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs import analysis, feed, relational, reports
from ledgerloom.jobs.common import run_job
from ledgerloom.jobs.refresh import refresh
from ledgerloom.operators import rekey
from ledgerloom.operators.directory import Directory, list_entities
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Table, Warehouse


def import_directory_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import sectors, edges and companies by natural key, and return the imported entities."""
    warehouse = run_job(relational.import_directory, spark, data_dir, warehouse_dir)
    return list_entities(Directory(*map(warehouse.read, tables.DIRECTORY)))


def import_history_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import financials and prices keyed by stock symbol, and return the imported row keys."""
    warehouse = run_job(relational.import_histories, spark, data_dir, warehouse_dir)
    key_dates = {
        tables.CORE_FINANCIALS: F.col("period_ending"),
        tables.FULL_FINANCIALS: F.coalesce("quarter_ending", "period_ending"),
        tables.DAILY_PRICES: F.col("date"),
    }
    imported_dfs = (
        warehouse.read(table, with_lineage=True).select(
            F.lit(table.name).alias("source_table"),
            "row_id",
            "stock_symbol",
            date_col.alias("key_date"),
        )
        for table, date_col in key_dates.items()
    )
    return reduce(DataFrame.union, imported_dfs)


def publish_directory_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the directory, publish it with surrogate keys, and return the companies.

    ``kept_id`` equals ``company_id`` if that id exists in the input table, and is null otherwise.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        feed.apply_to_directory(inputs, transaction)
        relational.publish_directory(inputs, transaction)
    sectors_df = warehouse.read(tables.PUBLISHED_SECTORS)
    existing_ids_df = inputs["companies"].select(
        "company_id", F.col("company_id").alias("kept_id")
    )
    return (
        rekey.with_catids(
            warehouse.read(tables.PUBLISHED_COMPANIES), sectors_df, "sector", "industry"
        )
        .join(existing_ids_df, "company_id", "left")
        .select(
            "stock_symbol",
            "company_id",
            "kept_id",
            "name",
            "sector_catid",
            "industry_catid",
        )
    )


def publish_history_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the feed, publish core financials and prices with surrogate keys, and return the keys.

    ``kept_row_id`` equals ``row_id`` if that id exists in the input table, and is null otherwise.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    key_dates = {tables.CORE_FINANCIALS: "period_ending", tables.DAILY_PRICES: "date"}
    with warehouse.transaction() as transaction:
        feed.apply_to_all_tables(inputs, transaction)
        relational.publish_histories(inputs, transaction, list(key_dates))

    def read_published_keys(table: Table) -> DataFrame:
        max_input_id = inputs[table.name].agg(F.max("row_id")).scalar()
        return warehouse.read(tables.PUBLISHED[table]).select(
            F.lit(table.name).alias("target_table"),
            "row_id",
            "company_id",
            F.col(key_dates[table]).alias("key_date"),
            F.when(F.col("row_id") <= max_input_id, F.col("row_id")).alias(
                "kept_row_id"
            ),
        )

    keys_df = reduce(DataFrame.union, map(read_published_keys, key_dates))
    with_symbols_df = rekey.with_symbols(
        keys_df, warehouse.read(tables.PUBLISHED_COMPANIES)
    )
    return with_symbols_df.select(*keys_df.columns, "stock_symbol")


def publish_bucketed_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all tables bucketed by ``company_id``, and return control totals per company.

    Like the reports that read these tables, the totals require no shuffle.
    """
    snapshot = run_job(
        relational.publish_histories, spark, data_dir, warehouse_dir
    ).snapshot()
    return reports.compute_published_totals(snapshot)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run or resume the directory, statement and price loads, and return coverage per company."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh(Inputs(spark, data_dir), warehouse)
    return reports.compute_company_coverage(warehouse.snapshot())


def publish_analysis_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    refresh_first: bool = True,
) -> DataFrame:
    """Refresh the warehouse, then publish each company's sector, ranks and latest price trend."""
    warehouse = Warehouse(spark, warehouse_dir)
    if refresh_first:
        refresh(Inputs(spark, data_dir), warehouse)
    with warehouse.transaction() as transaction:
        analysis.summarize_companies(transaction)
    return warehouse.read(tables.COMPANY_SUMMARIES)


def plan_next_crawl(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    refresh_first: bool = True,
) -> DataFrame:
    """Refresh the warehouse, then return each pending request with counts of symbols that need it.

    A symbol is new if it is missing from the ``companies`` input table.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if refresh_first:
        refresh(inputs, warehouse)
    with warehouse.transaction() as transaction:
        analysis.plan_crawl(inputs, transaction)
    input_symbols_df = (
        inputs["companies"]
        .select("stock_symbol", F.lit(True).alias("is_given"))
        .distinct()
    )
    requests_df = warehouse.read(tables.FETCH_LIST).join(
        input_symbols_df, "stock_symbol", "left"
    )
    return requests_df.groupBy("url", "kind").agg(
        F.count("stock_symbol").alias("n_symbols"),
        (F.count("stock_symbol") - F.count("is_given")).alias("n_new_symbols"),
        F.min("stock_symbol").alias("first_symbol"),
    )

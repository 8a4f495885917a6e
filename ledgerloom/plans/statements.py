"""Plans that transform raw statement documents into the wide financial tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.functions.ratios import DERIVED_COLUMNS
from ledgerloom.jobs import analysis, financials
from ledgerloom.jobs import statements as jobs
from ledgerloom.jobs.common import read_quarantined, run_job
from ledgerloom.jobs.relational import get_current_inputs, current_table
from ledgerloom.jobs.reports import with_eps_and_stats
from ledgerloom.operators import (
    alignment,
    fundamentals,
    labels,
    rekey,
    statements,
    wide,
)
from ledgerloom.schemas import WIDE_DATES
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse

DEFAULT_SYMBOL = "ALDX:ZORBIQ"
DEFAULT_PATTERN = "X:[A-M]"


def filter_statements(
    spark: SparkSession,
    data_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Filter raw documents separately by symbol, by symbol pattern and by non-null data."""
    raw_df = Inputs(spark, data_dir)["raw_statements"]
    filtered_df = statements.filter_statements(
        raw_df, _build_filter_conditions(symbol, pattern)
    )
    n_labels = F.array_size(F.map_keys("data")).alias("n_labels")
    return filtered_df.select(
        "selection", "seq", "stock_symbol", "duration", "doc_type", n_labels
    )


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row label in the raw documents, with a sample of its values."""
    return labels.field_catalog(Inputs(spark, data_dir)["raw_statements"])


def suggest_label_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels missing from the dictionary, with their impact and the closest known label."""
    inputs = Inputs(spark, data_dir)
    return labels.suggest_label_mappings(inputs["raw_statements"], inputs.dictionary)


def register_stock_symbols(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the distinct stock symbols in the raw documents."""
    warehouse = Warehouse(spark, warehouse_dir)
    symbols_df = statements.distinct_symbols(Inputs(spark, data_dir)["raw_statements"])
    with warehouse.transaction() as transaction:
        transaction.replace(tables.STOCK_SYMBOLS, symbols_df)
    return warehouse.read(tables.STOCK_SYMBOLS)


def classify_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer duration and type from arrival order for documents stored without a type."""
    return statements.classify_by_position(Inputs(spark, data_dir)["raw_statements"])


def align_statement_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each document's crawl, duration and type, tolerating missing pages and restarts."""
    return alignment.align_crawls(Inputs(spark, data_dir)["raw_statements"])


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every cell of the raw documents as a date, text or dollar amount."""
    inputs = Inputs(spark, data_dir)
    return statements.clean_cells(inputs["raw_statements"], inputs.label_rules)


def validate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw document's validation status: ``ok``, ``eps`` or a rejection reason."""
    inputs = Inputs(spark, data_dir)
    validated_df = statements.validate_statements(
        inputs["raw_statements"], inputs.dictionary
    )
    return validated_df.select("seq", "stock_symbol", "status", "n_periods")


def transpose_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed statements, one row per amount, without writing them."""
    inputs = Inputs(spark, data_dir)
    validated_df = statements.validate_statements(
        inputs["raw_statements"], inputs.dictionary
    )
    return _explode_amounts(statements.to_statements(validated_df))


def process_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the raw documents into six statement sets and an EPS set, and return the amounts."""
    warehouse = run_job(jobs.process_documents, spark, data_dir, warehouse_dir)
    return _explode_amounts(warehouse.read(tables.STATEMENTS))


def process_selected_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    conditions: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Process one batch per condition, and return each document's status and statement totals.

    Defaults to the three filters of ``filter_statements``, followed by all remaining documents.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for condition in conditions or [
        *_build_filter_conditions(DEFAULT_SYMBOL, DEFAULT_PATTERN).values(),
        "true",
    ]:
        with warehouse.transaction() as transaction:
            jobs.process_documents(inputs, transaction, condition)
    totals_df = (
        warehouse.read(tables.STATEMENTS)
        .select(
            "seq", F.posexplode_outer(F.map_values("amounts")).alias("place", "amount")
        )
        .groupBy("seq")
        .agg(
            F.count_if(F.zeroifnull("place") == 0).alias("n_statements"),
            F.sum(F.abs("amount")).alias("abs_total"),
        )
    )
    return (
        warehouse.read(tables.VERDICTS)
        .join(totals_df, "seq", "left")
        .fillna({"n_statements": 0})
    )


def reprocess_quarantined_documents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Accept all label suggestions, retry documents with unknown labels, and return the results.

    Recovered documents include their amounts; documents still in quarantine have only a status.
    If the statements table does not exist yet, it is loaded first.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        if not transaction.has(tables.STATEMENTS):
            jobs.process_documents(inputs, transaction)
    with warehouse.transaction() as transaction:
        jobs.accept_suggestions(inputs, transaction)
        jobs.reprocess_quarantined(inputs, transaction)

    snapshot = warehouse.snapshot()
    recovered_df = snapshot.read(tables.RECOVERED_DOCUMENTS).withColumn(
        "status", F.lit("ok")
    )
    quarantined_df = read_quarantined(
        snapshot, jobs.VALIDATE_DOCUMENTS
    ).withColumnRenamed("reason", "status")
    amounts_df = _explode_amounts(snapshot.read(tables.STATEMENTS))
    return (
        recovered_df.join(amounts_df.drop("stock_symbol"), "seq", "left")
        .unionByName(
            quarantined_df.select(*recovered_df.columns), allowMissingColumns=True
        )
        .select(*amounts_df.columns[:3], "status", *amounts_df.columns[3:])
    )


def rebuild_statement_sets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append to the statements table, then rebuild it, returning counts per set for each phase.

    A new table is seeded from the ``period_statements`` input. The counts show what a rebuild from
    the raw documents drops: statements whose source documents are no longer available.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        if not transaction.has(tables.STATEMENTS):
            transaction.replace(tables.STATEMENTS, inputs["period_statements"])
    count_dfs = [_count_statement_sets(warehouse, "before")]
    for phase, rebuild in (("appended", False), ("rebuilt", True)):
        with warehouse.transaction() as transaction:
            jobs.write_statements(inputs, transaction, rebuild)
        count_dfs.append(_count_statement_sets(warehouse, phase))
    return reduce(DataFrame.union, count_dfs)


def resolve_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each cleaned statement to a company by symbol, flagging unknown or ambiguous ones."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    keys_df = (
        inputs["period_statements"].select("seq", "idx", "stock_symbol").distinct()
    )
    resolved_df = wide.resolve_companies(keys_df, inputs["companies"])
    return resolved_df.select(*keys_df.columns, "n_matches", "status", "company_id")


def widen_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pivot cleaned statements to wide format, write them unmerged, and return their amounts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        pivoted_df = wide.pivot_statements(
            inputs["period_statements"], inputs.dictionary
        )
        transaction.replace(tables.WIDENED_STATEMENTS, pivoted_df)
    return wide.unpivot_amounts(warehouse.read(tables.WIDENED_STATEMENTS))


def transfer_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the three statement types into the wide table, and return its unpivoted amounts."""
    snapshot = run_job(
        financials.transfer_statements, spark, data_dir, warehouse_dir
    ).snapshot()
    wide_df = current_table(tables.FULL_FINANCIALS, Inputs(spark, data_dir), snapshot)
    return wide.unpivot_amounts(wide_df.drop("row_id"))


def audit_statement_transfer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the statements, then audit changes to periods, amounts and accounting identities."""
    warehouse = run_job(financials.transfer_statements, spark, data_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        analysis.audit_wide_table(Inputs(spark, data_dir), transaction)
    return warehouse.read(tables.TRANSFER_AUDIT)


def pages_to_financials(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build wide rows from landed pages and return their amounts with EPS and ranker statistics."""
    snapshot = run_job(
        financials.build_page_financials, spark, data_dir, warehouse_dir
    ).snapshot()
    enriched_df = with_eps_and_stats(snapshot.read(tables.FULL_FINANCIALS), snapshot)
    return wide.unpivot_amounts(enriched_df).select(
        "stock_symbol",
        *WIDE_DATES,
        "quarter",
        "column_name",
        "amount",
        "eps",
        *DERIVED_COLUMNS
    )


def attach_eps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each wide row to the value from the latest EPS document for its quarter."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    wide_df = rekey.with_symbols(inputs["full_financials"], inputs["companies"])
    keys_df = wide_df.select("row_id", "company_id", "stock_symbol", *WIDE_DATES)
    return wide.attach_eps(keys_df, inputs["raw_statements"])


def to_core_financials(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert the wide table to the core schema, with one multiplier per statement type."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    wide_df = rekey.with_symbols(inputs["full_financials"], inputs["companies"])
    return wide.to_core_financials(wide_df, inputs["period_statements"])


def complete_core_financials(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill core financials from wide rows and EPS, and write them with ranker statistics."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    wide_df = rekey.with_symbols(inputs["full_financials"], inputs["companies"])
    with_eps_df = wide.attach_eps(wide_df, inputs["raw_statements"])
    derived_core_df = wide.to_core_financials(with_eps_df, inputs["period_statements"])
    filled_df = fundamentals.fill_gaps(inputs["core_financials"], derived_core_df)
    with warehouse.transaction() as transaction:
        transaction.replace(
            tables.COMPLETED_FINANCIALS, fundamentals.add_ranker_stats(filled_df)
        )
    return warehouse.read(tables.COMPLETED_FINANCIALS)


def vertical_financials(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the wide table in long format: one row per company, period and line item."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    latest_df = wide.latest_wide_rows(inputs["full_financials"])
    with warehouse.transaction() as transaction:
        transaction.replace(
            tables.VERTICAL_FINANCIALS,
            wide.to_long_format(latest_df, inputs.dictionary),
        )
    return warehouse.read(tables.VERTICAL_FINANCIALS)


def _build_filter_conditions(symbol: str, pattern: str) -> dict[str, Column]:
    return {
        "symbol": F.col("stock_symbol") == symbol,
        "pattern": F.col("stock_symbol").rlike(pattern),
        "has_data": F.col("data").isNotNull(),
    }


def _explode_amounts(period_statements: DataFrame) -> DataFrame:
    exploded_df = period_statements.select(
        "*", F.explode("amounts").alias("display_name", "amount")
    )
    header_cols = [
        "stock_symbol",
        "duration",
        "doc_type",
        "mult",
        *WIDE_DATES,
        "quarter_label",
    ]
    return exploded_df.select("seq", "idx", "display_name", *header_cols, "amount")


def _count_statement_sets(warehouse: Warehouse, phase: str) -> DataFrame:
    """Count current rows and symbols per statement set. The EPS set has null duration and type."""
    eps_df = warehouse.read(tables.EPS_DOCUMENTS).select("stock_symbol")
    return (
        warehouse.read(tables.STATEMENTS)
        .unionByName(eps_df, allowMissingColumns=True)
        .groupBy(F.lit(phase).alias("phase"), "duration", "doc_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("stock_symbol").alias("n_symbols"),
        )
    )

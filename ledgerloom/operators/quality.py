"""Data quality checks that detect inconsistent financial figures."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.fundamentals import PERIOD_KEY, deduplicate_periods
from ledgerloom.operators.joins import join_date_ranges, lookup
from ledgerloom.operators.ordering import exact_medians
from ledgerloom.operators.wide import COMPANY_PERIOD_KEY, to_compact
from ledgerloom.schemas import AMOUNT_COLUMNS, ANNUAL, CORE_VALUES, DURATIONS, QUARTERLY
from ledgerloom.scratch import checkpoint

# Maps each reported total to the SQL expression over line items that it must equal.
ACCOUNTING_IDENTITIES = {
    "gross_profit": "total_revenue - cost_of_revenue",
    "earnings_before_tax": "earnings_before_interest_and_tax - interest_expense",
    "total_assets": "total_liabilities + total_equity",
    "net_cash_flow": (
        "net_operating_cash_flow + net_cash_flow_from_investing + net_cash_flow_from_financing"
        " + coalesce(effect_of_exchange_rate, 0)"
    ),
}

FLOW_MEASURES = ("sales", "net_income", "operating_cash_flow")

# Long enough to include the end of the first quarter, but not the end of the previous fiscal year.
YEAR_LOOKBACK_DAYS = 320


def check_accounting_identities(
    wide_df: DataFrame,
    identities: Mapping[str, str] = ACCOUNTING_IDENTITIES,
    tolerance: float = 1.0,
) -> DataFrame:
    """Return the totals that differ from their expected value by more than ``tolerance`` dollars.

    A rule is skipped when either side is null.
    """
    checks = [
        F.struct(
            F.lit(total_col).alias("rule"),
            F.col(total_col).alias("reported"),
            F.expr(formula).alias("expected"),
        )
        for total_col, formula in identities.items()
    ]
    return (
        wide_df.select("row_id", "company_id", F.inline(F.array(*checks)))
        .filter(F.abs(F.col("reported") - F.col("expected")) > tolerance)
        .select("row_id", "rule", "company_id", "reported", "expected")
    )


def compare_wide_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    identities: Mapping[str, str] = ACCOUNTING_IDENTITIES,
    tolerance: float = 1.0,
) -> DataFrame:
    """Report whether each row is new after a load, and how its amounts and identity checks changed.

    A changed amount is counted as filled (was null), erased (now null) or restated.
    ``n_violations`` counts the identities that fail in ``after_df``, ``n_broken`` those that newly
    fail, and ``n_mended`` those that no longer fail. A skipped identity is not a failure.
    """
    diff_exprs = (
        f"abs({total_col} - ({formula}))" for total_col, formula in identities.items()
    )
    violation_exprs = (f"({diff} > {tolerance}) IS TRUE" for diff in diff_exprs)
    snapshot_sql = f"struct(array({', '.join(AMOUNT_COLUMNS)}) amounts, array({', '.join(violation_exprs)}) fails)"
    old_df, new_df = (
        df.selectExpr(*COMPANY_PERIOD_KEY, f"{snapshot_sql} AS {alias}")
        for df, alias in ((before_df, "old"), (after_df, "new"))
    )

    def count_matches(field: str, condition: str) -> Column:
        old_values = f"coalesce(old.{field}, array())"
        matches = f"zip_with({old_values}, new.{field}, (was, now) -> IF({condition}, true, NULL))"
        return F.size(F.array_compact(F.expr(matches)))

    return lookup(new_df, old_df, COMPANY_PERIOD_KEY).select(
        *COMPANY_PERIOD_KEY,
        F.col("old").isNull().alias("is_new"),
        count_matches("amounts", "was IS NULL AND now IS NOT NULL").alias("n_filled"),
        count_matches("amounts", "was IS NOT NULL AND now IS NULL").alias("n_erased"),
        count_matches("amounts", "was != now").alias("n_restated"),
        count_matches("fails", "now").alias("n_violations"),
        count_matches("fails", "now AND was IS NOT TRUE").alias("n_broken"),
        count_matches("fails", "was AND NOT now").alias("n_mended"),
    )


def reconcile_quarters_to_years(
    core_df: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare each fiscal year's flow measures with the sum of its four quarters."""
    key_cols = ["company_id", "period_ending"]
    annual_df = deduplicate_periods(core_df, ANNUAL).select(*key_cols, *FLOW_MEASURES)
    quarterly_df = join_date_ranges(
        deduplicate_periods(core_df, QUARTERLY).withColumnRenamed(
            "period_ending", "quarter_ending"
        ),
        annual_df.select(*key_cols),
        ["company_id"],
        day=F.col("quarter_ending"),
        first_day=F.date_sub("period_ending", YEAR_LOOKBACK_DAYS),
        last_day=F.col("period_ending"),
    )
    quarterly_totals = quarterly_df.groupBy(*key_cols).agg(
        *(F.count(name).alias(f"n_{name}") for name in FLOW_MEASURES),
        *(F.sum(name).alias(f"sum_{name}") for name in FLOW_MEASURES),
    )
    measures = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).alias("annual_value"),
            F.coalesce(f"n_{name}", F.lit(0)).alias("n_quarters"),
            F.col(f"sum_{name}").alias("quarter_sum"),
        )
        for name in FLOW_MEASURES
    ]
    annual_value = F.col("annual_value")
    status = (
        F.when(annual_value.isNull() | (F.col("n_quarters") != 4), "incomplete")
        .when(
            F.abs(annual_value - F.col("quarter_sum"))
            <= tolerance * F.abs(annual_value),
            "match",
        )
        .otherwise("mismatch")
    )
    comparison_df = annual_df.join(quarterly_totals, key_cols, "left").select(
        *key_cols, F.inline(F.array(*measures))
    )
    return comparison_df.withColumn("status", status)


def compare_core_to_wide(
    core_df: DataFrame, wide_df: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Return values that differ between the core and wide tables by over ``tolerance`` dollars."""
    compact_df = deduplicate_periods(to_compact(wide_df), *DURATIONS)
    common_cols = [name for name in CORE_VALUES if name in compact_df.columns]
    joined_df = (
        deduplicate_periods(core_df, *DURATIONS)
        .alias("core")
        .join(compact_df.alias("wide"), PERIOD_KEY)
    )
    stack_args = ", ".join(
        f"'{name}', core.{name}, wide.{name}" for name in common_cols
    )
    unpivoted_df = joined_df.selectExpr(
        *PERIOD_KEY,
        f"stack({len(common_cols)}, {stack_args}) AS (field, core_value, wide_value)",
    )
    return unpivoted_df.filter(
        F.abs(F.col("core_value") - F.col("wide_value")) > tolerance
    )


def detect_restatements(statements: DataFrame) -> DataFrame:
    """Find line items reported with different values for the same company, type and period."""
    period_key = ["stock_symbol", "duration", "doc_type", "period_end"]
    arrival_order = F.struct("seq", "idx")
    dated_df = statements.withColumn(
        "period_end", F.coalesce("quarter_ending", "period_ending")
    )
    dated_df = dated_df.dropna(subset=["stock_symbol", "period_end"])

    # Most periods are reported only once, so filter them out before exploding the line items.
    is_repeated = (F.min("seq") < F.max("seq")) | (F.min("idx") < F.max("idx"))
    repeated_periods = (
        dated_df.groupBy(*period_key)
        .agg(is_repeated.alias("repeated"))
        .filter("repeated")
    )
    line_items = (
        lookup(dated_df, repeated_periods, period_key, "left_semi")
        .dropDuplicates(["seq", "idx"])
        .select(
            *period_key,
            "seq",
            "idx",
            F.explode("amounts").alias("display_name", "amount"),
        )
    )
    return (
        line_items.dropna(subset="amount")
        .groupBy(*period_key, "display_name")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_distinct("amount").alias("n_values"),
            F.min_by("amount", arrival_order).alias("first_amount"),
            F.max_by("amount", arrival_order).alias("last_amount"),
        )
        .filter(F.col("n_values") > 1)
    )


def detect_unit_errors(
    core_df: DataFrame, factor: float = 100.0, min_rows: int = 3
) -> DataFrame:
    """Find statements whose sales are at least ``factor`` times above or below the company median."""
    key_cols = ["company_id", "duration"]
    sales = F.col("sales")
    median = F.col("median_sales")
    sales_df = core_df.filter((sales > 0) & F.col("duration").isin(*DURATIONS)).select(
        "row_id", *key_cols, "period_ending", "sales"
    )
    # Only groups whose max/min ratio reaches the factor can have outliers, so only they need a median.
    is_candidate = (F.count("*") >= min_rows) & (F.max(sales) >= factor * F.min(sales))
    candidate_keys = (
        sales_df.groupBy(*key_cols).agg(is_candidate.alias("suspect")).filter("suspect")
    )
    candidates_df = checkpoint(lookup(sales_df, candidate_keys, key_cols, "left_semi"))
    direction = F.when(sales >= factor * median, "high").when(
        sales * factor <= median, "low"
    )
    return (
        lookup(
            candidates_df,
            exact_medians(candidates_df, key_cols, "sales", "median_sales"),
            key_cols,
        )
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )

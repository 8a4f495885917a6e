"""Reconcile announced stock splits with those detected in prices. Neither is authoritative."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_date_ranges
from ledgerloom.operators.merge import top_n_per_key
from ledgerloom.operators.rekey import with_symbols
from ledgerloom.scratch import checkpoint

MAX_OFFSET_DAYS = 30


def reconcile_split_notices(
    adjusted_prices: DataFrame,
    actions: DataFrame,
    companies: DataFrame,
    max_offset_days: int = MAX_OFFSET_DAYS,
) -> DataFrame:
    """Return each split in ``adjusted_prices`` with its best notice, plus all unmatched notices.

    A notice is a candidate for a split of the same firm within ``max_offset_days``; company ids
    that share a symbol are one firm. Candidates are ranked by matching ratio, then nearest date,
    then lowest id. The ``outcome`` is ``announced``, ``terms_differ``, ``unannounced`` or
    ``not_in_prices``.

    ``kind`` is matched ignoring case and surrounding spaces, and notices repeated under another id
    are deduplicated. A notice without a date never matches, and one with non-positive share counts
    has a null ``announced_ratio``.
    """
    splits = checkpoint(
        _with_firm_key(adjusted_prices.dropna(subset="split_status"), companies).select(
            "firm", "company_id", "date", "split_ratio", "split_status"
        )
    )
    notices = _split_notices(actions, companies)
    effective_date = F.col("effective_date")
    offset_days = F.datediff("effective_date", "date")
    candidates = join_date_ranges(
        notices.drop("company_id"),
        splits,
        ["firm"],
        effective_date,
        first_day=F.date_sub("date", max_offset_days),
        last_day=F.date_add("date", max_offset_days),
        how="right",
    )
    ratio_matches = F.col("announced_ratio").eqNullSafe(F.col("split_ratio"))
    order_by = [~ratio_matches, F.abs(offset_days).asc_nulls_last(), "notice_id"]
    best_matches = top_n_per_key(
        candidates, ["company_id", "date"], order_by, 1, "place"
    )
    outcome = (
        F.when(F.col("date").isNull(), "not_in_prices")
        .when(F.col("notice_id").isNull(), "unannounced")
        .when(ratio_matches, "announced")
        .otherwise("terms_differ")
    )
    unmatched = notices.join(best_matches.select("notice_id"), "notice_id", "left_anti")
    return best_matches.unionByName(unmatched, allowMissingColumns=True).select(
        *splits.columns[1:],
        "notice_id",
        "effective_date",
        "announced_ratio",
        offset_days.alias("days_off"),
        outcome.alias("outcome"),
    )


def _split_notices(actions: DataFrame, companies: DataFrame) -> DataFrame:
    new_shares = F.col("new_shares")
    old_shares = F.col("old_shares")
    ratio = F.when((new_shares > 0) & (old_shares > 0), new_shares / old_shares).alias(
        "announced_ratio"
    )
    min_notice_id = F.min("notice_id").alias("notice_id")
    return (
        _with_firm_key(actions.filter(F.lower(F.trim("kind")) == "split"), companies)
        .groupBy("firm", "effective_date", ratio)
        .agg(min_notice_id, F.min_by("company_id", "notice_id").alias("company_id"))
    )


def _with_firm_key(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ``firm`` join key: the stock symbol, falling back to the company id."""
    keys = (
        F.concat(F.lit(f"{name} "), name) for name in ("stock_symbol", "company_id")
    )
    return with_symbols(df, companies).withColumn("firm", F.coalesce(*keys))

"""Exact window functions that scale to groups of any size.

A regular window sends a whole group to one task. Here the rows are range-partitioned evenly by
sort order, the window runs within each partition, and the result is combined with a carry-over
value from the group's earlier partitions. A partition boundary splits at most one group, so there
are fewer carry-over values than shuffle partitions, and they can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.scratch import checkpoint


def with_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition id as ``_slice``.

    The result is checkpointed so that the ids stay stable across reads and task retries.
    """
    return checkpoint(
        df.repartitionByRange(*order_cols).withColumn("_slice", F.spark_partition_id())
    )


def with_running_total(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    sliced_df = with_range_slices(df, [*key_cols, *order_cols])
    prior_slices_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        _filter_boundary_groups(sliced_df, key_cols)
        .groupBy(*key_cols, "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(
            *key_cols,
            "_slice",
            F.sum("_total").over(prior_slices_window).alias("_carry")
        )
    )
    running_window = (
        Window.partitionBy(*key_cols, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(value).over(running_window) + F.coalesce("_carry", F.lit(0))
    return _with_carry(sliced_df, carry_df, key_cols).select(
        *df.columns, total.alias(output_col)
    )


def with_row_number(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ascending by ``order_cols`` with nulls first."""
    return with_running_total(df, key_cols, order_cols, F.lit(1), output_col)


def with_lag(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value`` within each group, or null for the group's first row."""
    sliced_df = with_range_slices(df, [*key_cols, *order_cols])
    cross_slice_window = Window.partitionBy(*key_cols).orderBy("_slice")
    carry_df = (
        _filter_boundary_groups(sliced_df, key_cols)
        .groupBy(*key_cols, "_slice")
        .agg(F.max_by(value, F.struct(*order_cols)).alias("_last"))
        .select(
            *key_cols, "_slice", F.lag("_last").over(cross_slice_window).alias("_carry")
        )
    )
    slice_window = Window.partitionBy(*key_cols, "_slice").orderBy(*order_cols)
    is_first_in_slice = F.row_number().over(slice_window) == 1
    previous = F.when(is_first_in_slice, F.col("_carry")).otherwise(
        F.lag(value).over(slice_window)
    )
    return _with_carry(sliced_df, carry_df, key_cols).select(
        *df.columns, previous.alias(output_col)
    )


def value_rank_ranges(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``first`` and ``last`` sorted position of each distinct non-null value per group.

    Positions are 1-based and ascending, so ``first`` is the value's rank. Ties are aggregated
    before the shuffle.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*key_cols, value_col).count()
    )
    cumulative_df = with_running_total(
        counts, key_cols, [value_col], F.col("count"), "last"
    )
    return cumulative_df.select(
        *key_cols,
        value_col,
        (F.col("last") - F.col("count") + 1).alias("first"),
        "last"
    )


def exact_medians(
    df: DataFrame, key_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median, ignoring nulls. Even counts average the middle two values."""
    group_sizes = df.groupBy(*key_cols).agg(F.count(value_col).alias("_size"))
    midpoint = (F.col("_size") + 1) / 2
    return (
        lookup(value_rank_ranges(df, key_cols, value_col), group_sizes, key_cols)
        .filter(
            (F.col("first") <= F.ceil(midpoint)) & (F.col("last") >= F.floor(midpoint))
        )
        .groupBy(*key_cols)
        .agg(F.avg(value_col).alias(output_col))
    )


def _filter_boundary_groups(sliced_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep only the groups that can span partitions, which are the last group of each partition."""
    if not key_cols:
        return sliced_df
    last_keys = (
        sliced_df.groupBy("_slice")
        .agg(F.max(F.struct(*key_cols)).alias("last"))
        .select("last.*")
    )
    return lookup(sliced_df, F.broadcast(last_keys), key_cols, "left_semi")


def _with_carry(
    sliced_df: DataFrame, carry_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    non_null_carry_df = F.broadcast(carry_df.filter(F.col("_carry").isNotNull()))
    return lookup(sliced_df, non_null_carry_df, [*key_cols, "_slice"])

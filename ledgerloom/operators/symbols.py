"""Suggest corrections for unmatched stock symbols using an edit-distance join."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.merge import top_n_per_key
from ledgerloom.scratch import checkpoint

MAX_DISTANCE = 2

_KEY_PREFIX_LENGTH = 20


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return all pairs from two string columns within ``max_distance`` edits, with ``distance``.

    Uses symmetric-delete blocking: two strings k edits apart become equal after at most k deletions
    from each, and so do their last 20 characters. Each deletion variant of that suffix is a join
    key, so only similar strings are compared, and the number of keys per string is bounded
    regardless of its length. Unlike a q-gram, such a key is not shared by all symbols of an
    exchange. Distances are computed on the full strings.
    """
    (left_col,), (right_col,) = left.columns, right.columns

    def with_join_keys(df: DataFrame, column: str) -> DataFrame:
        variants = F.explode(
            _deletion_variants(F.right(column, F.lit(_KEY_PREFIX_LENGTH)), max_distance)
        )
        return df.withColumn("_key", variants).withColumn("_key", F.xxhash64("_key"))

    return (
        with_join_keys(left, left_col)
        .join(
            with_join_keys(right, right_col).hint("merge"), "_key"
        )  # planner underestimates the exploded size
        .select(
            left_col,
            right_col,
            F.levenshtein(left_col, right_col, max_distance).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def suggest_symbol_repairs(
    companies: DataFrame, *sources: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each unmatched ``stock_symbol`` in ``sources`` with its closest known symbol.

    Matching ignores leading and trailing spaces and ASCII case. ``n_candidates`` counts the known
    symbols at the minimum ``distance``, and the first in sort order is the ``suggested_symbol``;
    with exactly one candidate, the repair is unambiguous. No rows are re-keyed, since a similar
    symbol may belong to another company.
    """
    source_symbols = (
        df.select("stock_symbol", F.lit(n).alias("n")) for n, df in enumerate(sources)
    )
    known = companies.select("stock_symbol").dropna().distinct()
    unknown = checkpoint(
        reduce(DataFrame.union, source_symbols)
        .dropna()
        .groupBy("stock_symbol")
        .agg(F.count_distinct("n").cast("int").alias("n_sources"))
        .join(known, "stock_symbol", "left_anti")
        .withColumn("written", _normalize_symbol(F.col("stock_symbol")))
    )
    candidates = known.groupBy(
        _normalize_symbol(F.col("stock_symbol")).alias("stored")
    ).agg(F.count("*").alias("n_symbols"), F.min("stock_symbol").alias("first"))
    matches_by_distance = (
        edit_distance_join(
            unknown[["written"]].distinct(), candidates[["stored"]], max_distance
        )
        .join(candidates, "stored")
        .groupBy("written", "distance")
        .agg(
            F.sum("n_symbols").alias("n_candidates"),
            F.min("first").alias("suggested_symbol"),
        )
    )
    nearest = top_n_per_key(matches_by_distance, ["written"], ["distance"], 1, "place")
    return (
        unknown.join(nearest, "written", "left")
        .select(
            "stock_symbol", "n_sources", "distance", "n_candidates", "suggested_symbol"
        )
        .fillna({"n_candidates": 0})
    )


def _normalize_symbol(symbol: Column) -> Column:
    return F.translate(F.trim(symbol), ascii_lowercase, ascii_uppercase)


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return ``text`` and every variant of it with up to ``max_deletions`` characters deleted."""

    def delete_one_char(variant: Column) -> Column:
        positions = F.sequence(
            F.lit(1), F.length(variant) + 1
        )  # the last position is a no-op
        return F.transform(positions, lambda pos: F.overlay(variant, F.lit(""), pos, 1))

    variants = F.array(text)
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return variants

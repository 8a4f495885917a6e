"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_DAYS = 128


def lookup(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of ``df`` to ``lookup_df``, which must be unique on ``key_cols``.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions, but only when both sides come directly from a shuffle. The null-safe
    comparison guarantees that, even for a table that was just grouped by the same key.
    """
    aliases = {column: f"_matched_{column}" for column in key_cols}
    join_condition = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Run a left ``lookup``, salting the join key with a hash of ``salt_cols`` to reduce skew.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead. ``df`` is scanned twice.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)))
    replicated = lookup(
        salted.select(*key_cols, "_salt").distinct(), lookup_df, key_cols, "inner"
    )
    return lookup(salted, replicated, [*key_cols, "_salt"]).drop("_salt")


def join_date_ranges(
    df: DataFrame,
    ranges: DataFrame,
    key_cols: Sequence[str],
    day: Column,
    first_day: Column,
    last_day: Column,
    how: str = "inner",
) -> DataFrame:
    """Join each row of ``df`` to the ``ranges`` with the same key that contain ``day``, inclusive.

    Dates are binned and the bin is added to the join key, so each row is compared only with nearby
    ranges rather than its key's entire history.
    """

    def date_bin(date: Column) -> Column:
        return F.floor(F.unix_date(date) / _BLOCK_DAYS)

    aliases = {column: f"_range_{column}" for column in key_cols}
    binned_ranges = (
        ranges.withColumns({"_first": first_day, "_last": last_day})
        .withColumn(
            "_block",
            F.explode(F.sequence(date_bin(F.col("_first")), date_bin(F.col("_last")))),
        )
        .withColumnsRenamed(aliases)
    )
    join_condition = [
        *(F.col(column) == F.col(alias) for column, alias in aliases.items()),
        date_bin(day) == F.col("_block"),
        day.between(F.col("_first"), F.col("_last")),
    ]
    return df.join(binned_ranges, join_condition, how).drop(
        "_first", "_last", "_block", *aliases.values()
    )

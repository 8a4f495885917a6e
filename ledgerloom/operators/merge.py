"""Merge rules that reduce multiple versions of a key to one row.

DataFrames are unordered, so "latest" always means the greatest value of the given order columns.
All rules reduce on the map side before shuffling, and merged rows retain their lineage. Results
are therefore independent of row order and batch boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.literals import string_array_literal

ARRIVAL_ORDER = ("seq", "pos")

# Serial number assigned to a row on first write and preserved by merges.
SERIAL = "serial"

# A set of fields is stored as a bitmask of two 64-bit words. Field numbers are 1-based.
_MASK_WORDS = ("low", "high")
_MAX_FIELDS = 127


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Null keys are equal, and null ``order_by`` values are oldest."""
    return top_n_per_key(
        df, key_cols, [F.desc(column) for column in order_by], 1, "_place"
    ).drop("_place")


def find_missing_keys(
    table: DataFrame, references: DataFrame, key_col: str
) -> DataFrame:
    """Return a key-only ``table`` row for each non-null key in ``references`` that it lacks."""
    missing = (
        references.select(key_col)
        .dropna()
        .distinct()
        .join(table.select(key_col), key_col, "left_anti")
    )
    return table.limit(0).unionByName(missing, allowMissingColumns=True)


class MergeRule(Protocol):
    """Strategy for upserting into a table that has one row per ``key``."""

    key: tuple[str, ...]

    def apply(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge ``updates``, which may have duplicate keys, into ``stored``, retaining lineage."""


@dataclass(frozen=True)
class LatestRow:
    """Keep the latest row per key. If ``order`` is empty, a key's rows are assumed identical."""

    key: tuple[str, ...]
    order: tuple[str, ...] = ARRIVAL_ORDER

    def apply(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        combined = stored.unionByName(updates, allowMissingColumns=True)
        if not self.order:
            return combined.dropDuplicates(list(self.key))
        return latest(combined, self.key, self.order)


@dataclass(frozen=True)
class AggregateByKey:
    """Aggregate rows by key. ``measures`` maps each column to its SQL aggregate function."""

    key: tuple[str, ...]
    measures: Mapping[str, str]

    def apply(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{function}({n}) AS {n}") for n, function in self.measures.items()
        )
        combined = stored.unionByName(updates, allowMissingColumns=True)
        return combined.groupBy(*self.key).agg(*agg_exprs)


@dataclass(frozen=True)
class LatestAcrossSources:
    """Take all of a key's ``values`` from one of two ``sources`` whose seqs are not comparable.

    Each source's candidate is its row with the greatest ``seq`` and ``pos``. The candidate with the
    later ``fetched_at`` wins, and ties go to the second source. The other is stored as ``rival``,
    because it may beat the winning source's next candidate. A row with a null ``source`` is an
    import or a key-only placeholder and loses to any candidate. ``kept`` columns take their maximum
    value regardless of the winner.
    """

    key: tuple[str, ...]
    values: tuple[str, ...]
    sources: tuple[str, str]
    kept: tuple[str, ...] = ()

    def apply(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        source = F.col("source")
        record = F.struct(*ARRIVAL_ORDER, "fetched_at", *self.values)

        def latest_candidate(source_name: str, other_source: str) -> Column:
            return F.max(
                F.when(source == source_name, record).when(
                    source == other_source, F.col("rival")
                )
            )

        fallback = F.max(
            F.when(source.isNull(), F.struct(*self.kept, record.alias("own")))
        )["own"]
        candidates = (
            stored.unionByName(updates, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                fallback.alias("oldest"),
                latest_candidate(*self.sources).alias("first"),
                latest_candidate(*reversed(self.sources)).alias("second"),
                *(F.max(name).alias(name) for name in self.kept),
            )
        )
        first, second = F.col("first"), F.col("second")
        first_wins = second.isNull() | (first["fetched_at"] > second["fetched_at"])
        first_source = F.when(first.isNotNull(), self.sources[0])
        return candidates.select(
            *self.key,
            *self.kept,
            F.when(first_wins, first_source).otherwise(self.sources[1]).alias("source"),
            F.when(first_wins, F.coalesce(first, "oldest"))
            .otherwise(second)
            .alias("winner"),
            F.when(first_wins, second).otherwise(first).alias("rival"),
        ).select(*self.key, *self.kept, "source", "winner.*", "rival")


@dataclass(frozen=True)
class LatestFields:
    """Field-level last-write-wins: each field takes its latest update, even if the value is null.

    An update is one row. Each of its ``cells`` has a ``field``, identified by its ``number``, and a
    numeric ``value``. Cells with a null field are ignored, so an update can simply ensure that the
    key exists. Merged rows track lineage in ``setters``: the ``stamp`` of each update still in
    effect and a bitmask of the fields it set. This lets late-arriving updates merge incrementally.
    Rows stored with per-field ``stamps`` are migrated to ``setters`` on their next merge.
    """

    key: tuple[str, ...]
    fields: tuple[str, ...]
    order: tuple[str, ...] = ARRIVAL_ORDER

    def __post_init__(self) -> None:
        if len(self.fields) > _MAX_FIELDS:
            raise ValueError(f"At most {_MAX_FIELDS} fields can be merged one by one.")

    def number(self, name: Column) -> Column:
        """Return the 1-based number of the named field, or null if it is unknown."""
        return F.nullif(
            F.array_position(string_array_literal(self.fields), name), F.lit(0)
        ).cast("int")

    def on_top_of(self, merged: DataFrame, base: DataFrame) -> DataFrame:
        """Overlay the fields set in ``merged`` onto ``base``, which has one row per key."""
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_older.{name}")) for name in self.key
        ]
        joined = merged.join(
            base.select(F.struct("*").alias("_older")), join_condition, "full"
        )
        exprs = {name: f"coalesce({name}, _older.{name})" for name in base.columns}
        for number, name in enumerate(self.fields, 1):
            exprs[name] = f"IF({_is_bit_set_sql(number)}, {name}, _older.{name})"
        with_masks = joined.withColumns(_field_mask_columns(_STORED_SETTERS_SQL))
        return with_masks.selectExpr(
            *(f"{exprs.get(n, n)} AS {n}" for n in merged.columns)
        )

    def apply(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        dtypes = dict(stored.dtypes)
        stamp = F.struct(*self.order).cast(stored.schema["stamps"].dataType.valueType)
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self.key
        ]

        def superseded_bits_sql(word: str) -> str:
            return f"aggregate(_old, 0L, (b, old) -> IF(old.stamp > one.stamp, b | old.{word}, b))"

        merged = (
            stored.join(self._winning_cells(updates, stamp), join_condition, "full")
            .withColumn("_old", F.expr(_STORED_SETTERS_SQL))
            .withColumn(
                "_new",
                F.expr(
                    _clear_bits_sql("coalesce(_arriving, array())", superseded_bits_sql)
                ),
            )
            .withColumns(_field_mask_columns("_new"))
        )

        # Build the expressions as SQL strings because a table has up to 73 fields.
        exprs = {name: f"coalesce({name}, _{name})" for name in self.key}
        for number, name in enumerate(self.fields, 1):
            value = f"CAST(get(_to, int(array_position(_set, {number})) - 1) AS {dtypes[name]})"
            exprs[name] = f"IF({_is_bit_set_sql(number)}, {value}, {name})"
        setters = f"concat(_new, {_clear_bits_sql('_old', lambda word: f'_{word}')})"
        exprs["setters"] = f"filter({setters}, one -> (one.low | one.high) != 0)"
        exprs["stamps"] = f"CAST(NULL AS {dtypes['stamps']})"
        return merged.selectExpr(
            *(f"{exprs.get(name, name)} AS {name}" for name in dtypes)
        )

    def _winning_cells(self, updates: DataFrame, stamp: Column) -> DataFrame:
        """Return each key's updated fields (``_set``), values (``_to``) and setters (``_arriving``).

        Among updates with the same key and field set, each task shuffles only the latest.
        """
        mask_cols = (
            F.expr(
                f"aggregate(cells, 0L, (b, cell) -> b | {_field_bit_sql('cell.field', word)}) AS {word}"
            )
            for word in _MASK_WORDS
        )
        with_masks = updates.select(
            *self.key, stamp.alias("stamp"), "cells", *mask_cols
        )
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("stamp"))
        newer_updates = newest_first.rowsBetween(Window.unboundedPreceding, -1)
        effective_masks = {
            word: F.col(word).bitwiseAND(
                F.bitwise_not(F.zeroifnull(F.bit_or(word).over(newer_updates)))
            )
            for word in _MASK_WORDS
        }
        is_latest_sql = (
            "(IF(cell.field < 64, low, high) & shiftleft(1L, cell.field)) != 0"
        )
        sets_any_field = F.expr("(low | high) != 0")
        cells = F.when(
            sets_any_field, F.expr(f"filter(cells, cell -> {is_latest_sql})")
        )
        return (
            latest(with_masks, [*self.key, *_MASK_WORDS], ["stamp"])
            .withColumns(effective_masks)
            .select(
                *self.key,
                cells.alias("cells"),
                F.struct("stamp", *_MASK_WORDS).alias("setter"),
            )
            .groupBy(*self.key)
            .agg(
                F.flatten(F.collect_list("cells")).alias("_cells"),
                F.collect_list(
                    F.when(F.col("cells").isNotNull(), F.col("setter"))
                ).alias("_all"),
            )
            .select(
                *(F.col(name).alias(f"_{name}") for name in self.key),
                F.col("_cells.field").alias("_set"),
                F.col("_cells.value").alias("_to"),
                F.col("_all").alias("_arriving"),
            )
        )


def _field_bit_sql(number: str, word: str) -> str:
    """Return SQL for a field's bit in the given mask word, or 0 if it belongs to the other word."""
    return (
        f"IF({number} div 64 = {_MASK_WORDS.index(word)}, shiftleft(1L, {number}), 0L)"
    )


def _field_mask_columns(setters: str) -> dict[str, Column]:
    """Return ``_low`` and ``_high`` columns holding the bitwise OR of all the setters' masks."""
    return {
        f"_{w}": F.expr(f"aggregate({setters}, 0L, (b, one) -> b | one.{w})")
        for w in _MASK_WORDS
    }


def _is_bit_set_sql(number: int) -> str:
    return f"(_{_MASK_WORDS[number // 64]} & shiftleft(1L, {number})) != 0"


def _clear_bits_sql(setters: str, bits_to_clear: Callable[[str], str]) -> str:
    """Return SQL that clears ``bits_to_clear(word)`` from each setter, which is bound to ``one``."""
    words = ", ".join(
        f"one.{word} & ~{bits_to_clear(word)} AS {word}" for word in _MASK_WORDS
    )
    return f"transform({setters}, one -> struct(one.stamp AS stamp, {words}))"


_STORED_SETTERS_SQL = f"""coalesce(
    setters,
    transform(map_entries(stamps), entry -> struct(
        entry.value AS stamp, {_field_bit_sql("entry.key", "low")} AS low, {_field_bit_sql("entry.key", "high")} AS high
    )),
    array()
)"""

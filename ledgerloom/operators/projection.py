"""Projection helpers for expensive expressions and wide tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumns``, Catalyst inlines an expression into every filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline_outer(F.array(F.struct(*fields))))


def melt(
    rows: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` into one row per non-null value, repeating the remaining columns.

    With ``keep_empty``, a row whose ``columns`` are all null is kept once, with null ``name_col``
    and ``value_col``.
    """
    id_cols = [column for column in rows.columns if column not in columns]
    columns_sql = ", ".join(columns)
    names_sql = ", ".join(f"'{column}'" for column in columns)
    values = F.expr(f"IF(coalesce({columns_sql}) IS NULL, NULL, array({columns_sql}))")
    exploded_df = rows.select(*id_cols, values.alias("_values")).select(
        *id_cols, F.posexplode_outer("_values").alias("_place", value_col)
    )
    should_keep = F.col(value_col).isNotNull() | (F.col("_place").isNull() & keep_empty)
    label = F.expr(f"get(array({names_sql}), _place)").alias(name_col)
    return exploded_df.filter(should_keep).select(*id_cols, label, value_col)

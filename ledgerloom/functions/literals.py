"""Helpers for embedding lookup tables in a query plan as literals.

``F.lit`` sends a list to the JVM one element at a time. These helpers send a single JSON string,
which Catalyst constant-folds.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def string_array_literal(values: Iterable[str]) -> Column:
    """Return an ``array<string>`` literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Return a ``map<string, string>`` literal."""
    return F.from_json(F.lit(json.dumps(dict(entries))), "map<string, string>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows.

    The optimizer knows the result is small, and evaluating it needs no Python workers.
    """
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).select(F.inline(F.array().cast(ArrayType(schema)))).limit(0)

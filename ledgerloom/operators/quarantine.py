"""A common schema for invalid records that jobs quarantine instead of failing on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import BIGINT, INT, STRING, make_schema

# seq is the id of the source document or row; pos and idx are positions within it.
REJECT_SCHEMA = make_schema(
    stage=STRING,
    reason=STRING,
    seq=BIGINT,
    pos=INT,
    idx=INT,
    stock_symbol=STRING,
    detail=STRING,
)


def to_rejects(
    df: DataFrame, stage: Column | str, reason: Column | str, **overrides: Column
) -> DataFrame:
    """Convert ``df`` to ``REJECT_SCHEMA`` with the given ``stage`` and ``reason``.

    The remaining columns come from ``overrides``, then from ``df``, and default to null.
    """
    column_exprs = {
        **{name: F.col(name) for name in REJECT_SCHEMA.names if name in df.columns},
        **overrides,
        "stage": F.lit(stage),
        "reason": F.lit(reason),
    }
    values = (
        column_exprs.get(name, F.lit(None)).cast(REJECT_SCHEMA[name].dataType)
        for name in REJECT_SCHEMA.names
    )
    return df.select(*values).toDF(*REJECT_SCHEMA.names)


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    """Return the distinct reject count, symbol count and first ``seq`` per stage and reason."""
    return (
        rejects.drop("detail")
        .distinct()
        .groupBy("stage", "reason")
        .agg(
            F.count("*").alias("n_rejects"),
            F.count_distinct("stock_symbol").alias("n_symbols"),
            F.min("seq").alias("first_seq"),
        )
    )

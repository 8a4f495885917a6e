"""Convert between the relational layout's surrogate ids and natural keys (catid and stock symbol).

The relational tables do not enforce unique natural keys. Duplicates resolve to the highest id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.directory import EDGE_KEY
from ledgerloom.operators.merge import SERIAL, latest

_SERIALS_PER_PARTITION = 1 << 31  # more rows than Spark can sort in one task
_ROW_INDEX_MASK = (
    1 << 33
) - 1  # the per-partition row index bits of monotonically_increasing_id


def with_catids(df: DataFrame, sectors: DataFrame, *roles: str) -> DataFrame:
    """Add ``<role>_catid`` for each ``<role>_id``, or null if the id matches no sector."""
    for role in roles:
        catids = sectors.select("sector_id", "catid").toDF(
            f"{role}_id", f"{role}_catid"
        )
        df = df.join(catids, f"{role}_id", "left")
    return df


def with_sector_ids(df: DataFrame, sectors: DataFrame, *roles: str) -> DataFrame:
    """Add ``<role>_id`` for each ``<role>_catid``. Spark eliminates the join if the id is unused."""
    sector_ids = sectors.groupBy("catid").agg(F.max("sector_id"))
    for role in roles:
        df = df.join(
            sector_ids.toDF(f"{role}_catid", f"{role}_id"), f"{role}_catid", "left"
        )
    return df


def with_symbols(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ``stock_symbol`` for each row's ``company_id``, or null if there is none."""
    return df.join(companies.select("company_id", "stock_symbol"), "company_id", "left")


def sectors_by_natural_key(sectors: DataFrame) -> DataFrame:
    """Deduplicate sectors to one row per non-null catid."""
    return latest(sectors.dropna(subset="catid"), ["catid"], ["sector_id"])


def edges_by_natural_key(edges: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return the distinct (parent, child) catid pairs.

    A null parent catid marks a top-level sector. Edges without a child catid are dropped.
    """
    catid_edges = with_catids(edges, sectors, "parent", "child").dropna(
        subset="child_catid"
    )
    return catid_edges.groupBy(*EDGE_KEY).agg(F.max("edge_id").alias("edge_id"))


def companies_by_natural_key(companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Deduplicate companies to one row per non-null symbol, with sector and industry catids."""
    latest_df = latest(
        companies.dropna(subset="stock_symbol"), ["stock_symbol"], ["company_id"]
    )
    return with_catids(latest_df, sectors, "sector", "industry").select(
        "stock_symbol", "name", "sector_catid", "industry_catid", "company_id"
    )


def rekey_by_symbol(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``stock_symbol`` and drop the rows whose company has none."""
    return with_symbols(df, companies).filter(F.col("stock_symbol").isNotNull())


def history_by_natural_key(
    df: DataFrame, companies: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Rekey financial or price rows by symbol, keeping the latest row per natural key."""
    return latest(rekey_by_symbol(df, companies), key_cols, ["row_id"])


def find_displaced_rows(
    df: DataFrame, companies: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest rows per company id and period that ``history_by_natural_key`` drops.

    Their company either has no symbol or shares it with a company that has a newer row for the
    same period.
    """
    surrogate_key = [
        name if name != "stock_symbol" else "company_id" for name in key_cols
    ]
    latest_df = df.groupBy(*surrogate_key).agg(F.max("row_id").alias("row_id"))
    retained_df = (
        rekey_by_symbol(latest_df, companies)
        .groupBy(*key_cols)
        .agg(F.max("row_id").alias("row_id"))
    )
    return df.join(
        latest_df.join(retained_df, "row_id", "left_anti"), "row_id", "left_semi"
    )


def with_serials(df: DataFrame, id_column: str, last_serial: int) -> DataFrame:
    """Assign a unique serial above ``last_serial`` to each row with neither an id nor a ``serial``.

    Each partition allocates from its own range, which avoids a shuffle but may leave gaps.
    """
    row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    new_serial = (
        last_serial
        + F.spark_partition_id().cast("long") * _SERIALS_PER_PARTITION
        + row_number
    )
    return df.withColumn(
        SERIAL, F.coalesce(SERIAL, F.when(F.col(id_column).isNull(), new_serial))
    )

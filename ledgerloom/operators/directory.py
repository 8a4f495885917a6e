"""Updates and merge rules for the sector graph and company list, identified by natural keys."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.merge import (
    ARRIVAL_ORDER,
    SERIAL,
    AggregateByKey,
    LatestAcrossSources,
)

EDGE_KEY = ("parent_catid", "child_catid")

LISTING, FEED = SOURCES = ("listing", "feed")

MERGE_SECTORS = LatestAcrossSources(
    ("catid",), ("name",), SOURCES, kept=("sector_id", SERIAL)
)
MERGE_EDGES = AggregateByKey(EDGE_KEY, {"edge_id": "max", SERIAL: "max"})
MERGE_COMPANIES = LatestAcrossSources(
    ("stock_symbol",),
    ("name", "sector_catid"),
    SOURCES,
    kept=("company_id", SERIAL, "industry_catid", "is_listed"),
)


class Directory(NamedTuple):
    """The three directory tables, or updates to them. A null parent marks a top-level sector."""

    sectors: DataFrame
    edges: DataFrame
    companies: DataFrame


def build_directory_updates(
    source: str,
    names: DataFrame,
    links: DataFrame,
    listings: DataFrame,
    other_catids: DataFrame | None = None,
    other_symbols: DataFrame | None = None,
) -> Directory:
    """Build updates from one source's sector names, parent-child links and company listings.

    Every referenced key gets an update with a null source, so the merge inserts it if missing.
    """
    lineage_cols = [F.lit(source).alias("source"), *ARRIVAL_ORDER, "fetched_at"]
    sector_updates = names.select(*lineage_cols, "catid", "name")
    company_updates = listings.select(
        *lineage_cols, "stock_symbol", "name", "sector_catid"
    )
    link_catids = links.select(F.explode(F.array("parent_catid", "catid")))
    listing_catids = listings.select("sector_catid")
    companies = _add_referenced_keys(company_updates, "stock_symbol", other_symbols)
    return Directory(
        sectors=_add_referenced_keys(
            sector_updates, "catid", link_catids, listing_catids, other_catids
        ),
        edges=links.select("parent_catid", F.col("catid").alias("child_catid")),
        companies=companies.withColumn("is_listed", F.lit(True)),
    )


def union_sector_edges(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return distinct existing and incoming edges with ``is_new``. Edges are never deleted."""
    return _flag_new_keys(existing, updates, EDGE_KEY)


def list_entities(directory: Directory) -> DataFrame:
    """Union the three directory tables under one schema. A company's parent is its sector."""
    sectors, edges, companies = directory
    projections = [
        sectors.selectExpr("'sector'", "catid", "NULL", "name", "NULL"),
        edges.selectExpr("'edge'", "child_catid", "parent_catid", "NULL", "NULL"),
        companies.selectExpr(
            "'company'", "stock_symbol", "sector_catid", "name", "industry_catid"
        ),
    ]
    column_names = ["entity", "entity_key", "parent_catid", "name", "industry_catid"]
    return reduce(DataFrame.union, (df.toDF(*column_names) for df in projections))


def list_keys(
    entity: str, existing: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Return the distinct existing and incoming keys of an ``entity`` with ``is_new``."""
    keys = _flag_new_keys(existing, updates, [key]).dropna()
    return keys.select(
        F.lit(entity).alias("entity"), F.col(key).alias("entity_key"), "is_new"
    )


def _flag_new_keys(
    existing: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    existing_keys = existing.select(*key_cols, F.lit(False).alias("is_new"))
    incoming_keys = updates.select(*key_cols, F.lit(True).alias("is_new"))
    return (
        existing_keys.unionByName(incoming_keys)
        .groupBy(*key_cols)
        .agg(F.bool_and("is_new").alias("is_new"))
    )


def _add_referenced_keys(
    updates: DataFrame, key: str, *references: DataFrame | None
) -> DataFrame:
    key_dfs = [df.toDF(key) for df in references if df is not None]
    if not key_dfs:
        return updates
    keys = reduce(DataFrame.union, key_dfs).dropna().distinct()
    return updates.unionByName(keys, allowMissingColumns=True)

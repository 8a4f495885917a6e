"""Traversals of the sector graph, which can contain cycles and sectors with multiple parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph import shortest_hops, transitive_closure


def sector_relatives(sectors: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each sector's direct children and parents, with nulls for a direction that has none."""
    neighbor_pairs = edges.selectExpr(
        "stack(2, parent_id, 'child', child_id, child_id, 'parent', parent_id)"
        " AS (sector_id, direction, relative_id)"
    )
    relative_details = sectors.select("sector_id", "catid", "name").toDF(
        "relative_id", "relative_catid", "relative_name"
    )
    directions = sectors.select(
        "sector_id", "catid", F.explode(F.lit(["child", "parent"])).alias("direction")
    )
    relatives = neighbor_pairs.distinct().join(relative_details, "relative_id")
    return directions.join(relatives, ["sector_id", "direction"], "left").select(
        *directions.columns, *relative_details.columns
    )


def reachable_sectors(
    sectors: DataFrame, edges: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Return the sectors reachable from ``roots`` (default: top level) with their minimum ``depth``."""
    if roots is None:
        roots = edges.filter(F.col("parent_id").isNull()).select("child_id")
    depths = shortest_hops(edges.select("parent_id", "child_id"), roots).toDF(
        "sector_id", "depth"
    )
    return depths.join(sectors, "sector_id", "left").select(
        "sector_id", "catid", "name", "depth"
    )


def sector_closure(edges: DataFrame) -> DataFrame:
    """Return all ancestor-descendant pairs, flagged ``in_cycle`` if the reverse pair also exists."""
    pair_cols = ["ancestor_id", "descendant_id"]
    closure = transitive_closure(edges.select("parent_id", "child_id")).toDF(
        *pair_cols, "distance"
    )
    reversed_pairs = closure.select(*reversed(pair_cols), F.lit(True)).toDF(
        *pair_cols, "in_cycle"
    )
    return closure.join(reversed_pairs, pair_cols, "left").fillna({"in_cycle": False})


def sector_financial_rollup(
    sectors: DataFrame,
    edges: DataFrame,
    companies: DataFrame,
    latest_annual_df: DataFrame,
) -> DataFrame:
    """Roll up company counts and latest annual figures per sector, including its descendants.

    Companies are pre-aggregated by (sector, industry), so only a few subtotals are joined to the
    transitive closure. Each subtotal counts once per ancestor, even if several paths lead to it.
    """
    group_cols = ["sector_id", "industry_id"]
    measures = {
        "n_companies": F.count("*"),
        "n_reporting": F.count("period_ending"),
        "total_sales": F.sum("sales"),
        "total_net_income": F.sum("net_income"),
    }
    subtotals = (
        companies.join(latest_annual_df, "company_id", "left")
        .groupBy(*group_cols)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    ancestor_pairs = (
        transitive_closure(edges.select("parent_id", "child_id"))
        .select("source", "target")
        .union(sectors.select("sector_id", "sector_id"))
    )
    totals = (
        subtotals.withColumn("target", F.explode(F.array(*group_cols)))
        .join(ancestor_pairs, "target")
        .dropDuplicates(["source", *group_cols])
        .groupBy(F.col("source").alias("sector_id"))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return (
        sectors.select("sector_id", "catid")
        .join(totals, "sector_id", "left")
        .fillna({"n_companies": 0, "n_reporting": 0})
    )

"""Subtree totals of a forest using parallel tree contraction (Miller and Reif, 1985).

Each round rakes all leaves into their parents, then compresses chains by splicing out a set of
non-adjacent single-child nodes. Together the two steps remove a constant fraction of any tree, so
the number of rounds is logarithmic in the tree's size, regardless of its depth.

A raked node already holds its total. A spliced node also records the sum of the nodes spliced out
between it and its only child. It then needs only the total of that child, which is removed in a
later round, so the rounds are expanded in reverse order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerloom.scratch import checkpoint, loop_steps

_LIVE, _RAKED, _SPLICED = range(3)


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each integer column in ``measures`` over every ``node`` and its descendants.

    ``nodes`` has one row per ``node``, with its ``parent`` (null for a root), ``depth`` and
    ``n_children``. Null measures count as zero. Children are partially aggregated before reaching
    their parent, so a node with high fan-out does not become a hot key.
    """
    indices = range(len(measures))
    active_nodes = nodes.select(
        "node",
        "parent",
        "depth",
        (F.col("depth") - 1).alias("parent_depth"),
        "n_children",
        # Track the round in a column, not a per-round literal, so Spark can reuse generated code.
        F.lit(0).alias("round"),
        # Partial sums for the node itself (own) and the ancestors spliced out just above it (above).
        *(F.zeroifnull(measures[n]).cast("long").alias(f"own_{n}") for n in indices),
        *(F.lit(0).cast("long").alias(f"above_{n}") for n in indices),
    )
    with loop_steps(nodes.sparkSession) as save_step:
        rounds = []
        while True:
            edge_count = Observation()
            rounds.append(
                save_step(
                    _rake_leaves(active_nodes, indices).observe(
                        edge_count, F.sum("n_children").alias("n")
                    )
                )
            )
            if not edge_count.get["n"]:
                break
            active_nodes = _compress_chains(rounds[-1], indices)

        # No edges remain, so every node in the last round holds its full subtree total.
        totals = rounds.pop().select("node", *(f"own_{n}" for n in indices))
        while rounds:
            totals = totals.union(_expand_round(rounds.pop(), totals, indices))
            totals = save_step(totals) if rounds else totals
        return checkpoint(totals.toDF("node", *measures))


def _rake_leaves(active_nodes: DataFrame, indices: range) -> DataFrame:
    """Aggregate leaves into their parents and set each node's ``fate``: live, raked or spliced."""
    is_leaf = F.col("n_children") == 0
    child_stats = active_nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count_if(~is_leaf).alias("n_left"),
        F.max(F.when(~is_leaf, F.col("node"))).alias("child"),
        F.max(F.when(~is_leaf, F.col("depth"))).alias("child_depth"),
        *(
            F.sum(F.when(is_leaf, _parent_contribution(n))).alias(f"raked_{n}")
            for n in indices
        ),
        *(
            F.sum(F.when(~is_leaf, F.col(f"above_{n}"))).alias(f"between_{n}")
            for n in indices
        ),
    )
    priority, parent_priority, child_priority = map(
        _splice_priority, ("depth", "parent_depth", "child_depth")
    )
    is_spliced = (
        (F.col("n_left") == 1)
        & (priority < parent_priority)
        & (priority < child_priority)
    )
    return active_nodes.join(child_stats, "node", "left").select(
        "node",
        "parent",
        "depth",
        "parent_depth",
        F.zeroifnull("n_left").alias("n_children"),
        (F.col("round") + 1).alias("round"),
        *(
            (F.col(f"own_{n}") + F.zeroifnull(f"raked_{n}")).alias(f"own_{n}")
            for n in indices
        ),
        *(f"{prefix}_{n}" for prefix in ("above", "between") for n in indices),
        F.when(is_spliced, F.col("child")).alias("child"),
        F.when(is_leaf, _RAKED)
        .when(is_spliced, _SPLICED)
        .otherwise(_LIVE)
        .alias("fate"),
    )


def _splice_priority(depth: str) -> Column:
    """Return a sort key; of two adjacent nodes, only the one with the lower key may be spliced.

    Ordering by the lowest set bit of the depth puts odd depths first, which exactly halves a
    regular chain. Ties are broken by a hash that changes each round. Roots sort last so that they
    never block their child from being spliced.
    """
    lowest_bit = F.expr(f"IF({depth} = 0, {2**62}, {depth} & -{depth})")
    return F.struct(lowest_bit.alias("bit"), F.xxhash64(depth, "round").alias("lot"))


def _compress_chains(raked: DataFrame, indices: range) -> DataFrame:
    """Return the live nodes, passing each spliced node's parent and partial sums to its child."""
    spliced = raked.filter(F.col("fate") == _SPLICED).select(
        F.col("child").alias("node"),
        F.struct(
            "parent",
            "parent_depth",
            *(_parent_contribution(n).alias(f"sum_{n}") for n in indices),
        ).alias("gone"),
    )
    spliced_parent = F.col("gone")
    parent_updates = {
        name: F.nvl2(spliced_parent, spliced_parent[name], F.col(name))
        for name in ("parent", "parent_depth")
    }
    sum_updates = {
        f"above_{n}": F.col(f"above_{n}") + F.zeroifnull(spliced_parent[f"sum_{n}"])
        for n in indices
    }
    round_columns = ["child", "fate", *(f"between_{n}" for n in indices)]
    remaining = raked.filter(F.col("fate") == _LIVE).drop(*round_columns)
    return (
        remaining.join(spliced, "node", "left")
        .withColumns(parent_updates | sum_updates)
        .drop("gone")
    )


def _expand_round(raked: DataFrame, totals: DataFrame, indices: range) -> DataFrame:
    """Compute totals for the nodes removed in one round, given the ``totals`` of later rounds."""
    child_totals = totals.toDF("child", *(f"below_{n}" for n in indices))
    spliced = raked.filter(F.col("fate") == _SPLICED).join(child_totals, "child")
    leaves = raked.filter(F.col("fate") == _RAKED).select(*totals.columns)
    sum_exprs = (f"own_{n} + between_{n} + below_{n}" for n in indices)
    return leaves.union(spliced.selectExpr("node", *sum_exprs))


def _parent_contribution(index: int) -> Column:
    return F.col(f"own_{index}") + F.col(f"above_{index}")

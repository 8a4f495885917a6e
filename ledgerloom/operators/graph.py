"""Graph algorithms implemented as iterative joins.

None has a depth limit, and all traverse a long chain in a logarithmic number of iterations. Every
iteration ends in a reliable checkpoint. Edges are two-column DataFrames: source, then target.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.scratch import checkpoint


def shortest_hops(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with ``hops``, its minimum edge count from any root.

    The state is a set of weighted paths, where a null source means "from a root". Each iteration
    extends the known distances by one path and applies pointer jumping to sources with in-degree 1.
    Pointer jumping halves the depth of chains and trees per iteration and never adds a path.
    """
    root_paths = roots.toDF("target").dropna().withColumn("length", F.lit(0))
    candidates = _edges_to_paths(edges).unionByName(
        root_paths, allowMissingColumns=True
    )
    from_root = F.col("source").isNull()
    distance = F.when(from_root, F.col("length"))
    prev_stats = None
    while True:
        paths = checkpoint(
            _keep_shortest_paths(
                candidates.filter(~F.col("source").eqNullSafe(F.col("target")))
            )
        )
        n_pending, *stats = paths.agg(
            F.count("source"), F.count(distance), F.sum(distance)
        ).first()
        if n_pending == 0 or stats == prev_stats:
            return (
                paths.filter(from_root).select("target", "length").toDF("node", "hops")
            )
        prev_stats = stats

        incoming = paths.groupBy(F.col("target").alias("_node")).agg(
            (F.count("*") == 1).alias("_single"),
            F.min("source").alias("_before"),
            F.min("length").alias("_length"),
            F.min(distance).alias("_distance"),
        )
        extend_paths = F.expr("""stack(2,
                IF(_single, _before, source), length + IF(_single, _length, 0),
                NULL, length + _distance
            ) AS (source, length)""")
        joined = lookup(
            paths, incoming.withColumnRenamed("_node", "source"), ["source"], "inner"
        )
        candidates = joined.select("target", extend_paths).dropna(subset="length")
        candidates = candidates.unionByName(paths.filter(from_root))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and shortest ``length`` for all paths of one or more edges.

    Each iteration doubles the maximum path length covered.
    """
    paths = checkpoint(_keep_shortest_paths(_edges_to_paths(edges)))
    max_length = 1
    while not (frontier := paths.filter(F.col("length") == max_length)).isEmpty():
        extended = (
            frontier.select("source", F.col("target").alias("_via"))
            .join(paths.withColumnRenamed("source", "_via"), "_via")
            .select("source", "target", (F.col("length") + max_length).alias("length"))
        )
        paths = checkpoint(_keep_shortest_paths(paths.unionByName(extended)))
        max_length *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``. Minimum nodes have no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star.
    """
    src_col, dst_col = edges.columns
    links = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while True:
        links = checkpoint(links.filter(F.col("high") != F.col("low")).distinct())
        adjacency = links.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes = adjacency.groupBy("node").agg(
            F.least("node", F.min("neighbour")).alias("least"),
            F.count("*").alias("degree"),
        )
        if nodes.filter(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return links.toDF("node", "component")

        min_by_low = nodes.select(F.col("node").alias("low"), "least")
        large_star = lookup(links, min_by_low, ["low"]).select(
            "high", F.col("least").alias("low")
        )
        min_by_high = large_star.groupBy("high").agg(F.min("low").alias("least"))
        links = lookup(large_star, min_by_high, ["high"]).selectExpr(
            "stack(2, high, least, low, least) AS (high, low)"
        )


def strongly_connected_components(
    edges: DataFrame, nodes: DataFrame | None = None
) -> DataFrame:
    """Return each ``node`` with its ``component``, ``component_size`` and ``on_cycle`` flag.

    Two nodes share a component if each is reachable from the other, and a component is identified
    by its minimum node. The result covers all non-null edge endpoints plus any extra ``nodes``.
    The transitive closure is never materialized.

    Nodes get pseudo-random ids and are labelled with their minimum ancestor and descendant ids.
    Where the two labels are equal, they identify the component. An edge whose endpoints differ in
    either label is on no cycle, so the rest splits into subgraphs that are processed the same way.
    """
    edges = checkpoint(edges.toDF("source", "target").distinct())
    is_self_loop = F.col("source").eqNullSafe(F.col("target")).alias("has_loop")
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"), is_self_loop
    )
    if nodes is not None:
        endpoints = endpoints.union(nodes.withColumn("has_loop", F.lit(False)))
    node_ids = checkpoint(
        endpoints.dropna()
        .groupBy("node")
        .agg(F.bool_or("has_loop").alias("has_loop"))
        .sortWithinPartitions(F.xxhash64("node"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    active_edges = _join_endpoint_values(edges, node_ids.select("node", "id")).select(
        "from", "to"
    )
    active_edges = checkpoint(
        active_edges.filter(F.col("from") != F.col("to")).toDF("source", "target")
    )
    resolved = node_ids.select("id", F.col("id").alias("group")).limit(0)
    while not active_edges.isEmpty():
        labels = checkpoint(_propagate_min_labels(active_edges))
        is_resolved = F.col("above") == F.col("below")
        resolved = resolved.union(labels.filter(is_resolved).select("id", "above"))
        subgraphs = labels.filter(~is_resolved).select("id", F.struct("above", "below"))
        internal_edges = _join_endpoint_values(active_edges, subgraphs).filter(
            F.col("from") == F.col("to")
        )
        active_edges = checkpoint(internal_edges.select("source", "target"))

    grouped = node_ids.join(resolved, "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )
    components = grouped.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    on_cycle = (F.col("has_loop") | (F.col("component_size") > 1)).alias("on_cycle")
    return lookup(grouped, components, ["group"]).select(
        "node", "component", "component_size", on_cycle
    )


def _join_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Inner join each edge to the values of its two endpoints, as ``from`` and ``to``."""
    with_source = lookup(edges, node_values.toDF("source", "from"), ["source"], "inner")
    return lookup(with_source, node_values.toDF("target", "to"), ["target"], "inner")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each ``id`` with its minimum ancestor (``above``) and descendant (``below``).

    A node counts as its own ancestor and descendant. Labels propagate forward and backward in the
    same iterations. As in ``shortest_hops``, a path jumps over a source with in-degree 1, and it
    terminates at a source with in-degree 0. A node that loses all its paths in one direction is on
    no cycle and is omitted.
    """
    paths = edges.selectExpr("""stack(6,
            true, source, target, source,   false, target, source, target,
            true, NULL, source, source,     false, NULL, source, source,
            true, NULL, target, target,     false, NULL, target, target
        ) AS (forward, source, target, label)""")
    node_label = F.when(F.col("source").isNull(), F.col("label").cast("decimal(38, 0)"))
    stats = None
    while True:
        grouped = paths.groupBy("forward", "source", "target")
        paths = checkpoint(grouped.agg(F.min("label").alias("label")))
        nodes = paths.groupBy("forward", F.col("target").alias("id")).agg(
            F.min("label").alias("least"),
            F.count("source").alias("n_ways"),
            F.min("source").alias("only"),
        )
        prev_stats = stats
        stats = paths.agg(F.count("source"), F.sum(node_label)).first()
        if stats == prev_stats or stats[0] == 0:
            break
        next_source = F.when(F.col("n_ways") > 1, F.col("source")).otherwise(
            F.col("only")
        )
        sources = nodes.withColumnRenamed("id", "source")
        messages = lookup(
            paths.dropna(), sources, ["forward", "source"], "inner"
        ).select(
            "forward", F.explode(F.array(next_source, F.lit(None))), "target", "least"
        )
        paths = paths.filter(F.col("source").isNull()).union(messages)

    directions = {"above": F.col("forward"), "below": ~F.col("forward")}
    labels = (
        F.min(F.when(condition, F.col("least"))).alias(name)
        for name, condition in directions.items()
    )
    return nodes.filter(F.col("n_ways") > 0).groupBy("id").agg(*labels).dropna()


def _edges_to_paths(edges: DataFrame) -> DataFrame:
    return edges.toDF("source", "target").dropna().withColumn("length", F.lit(1))


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("length").alias("length"))

"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.merge import top_n_per_key
from ledgerloom.operators.ordering import with_range_slices
from ledgerloom.scratch import checkpoint

# Added to every search radius so that floating-point error cannot exclude a boundary point.
_EPSILON = 1e-12


def nearest_neighbours(
    points: DataFrame, id_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``peer_id``, ``distance`` and ``peer_rank``.

    Coordinates must be between -1 and 1. Distances are Euclidean, and ties go to the lower id.

    1. Points with identical coordinates share one search, and only their lowest ids can be peers.
    2. Adjacent points on a Z-order curve give a search radius that contains enough peers.
    3. Each position is joined to the cells its radius overlaps, in a grid sized to that radius.
       Dense regions therefore use fine cells, and each position has only a few candidates.
    """
    eligible = top_n_per_key(
        points.select(id_col, *axes), axes, [id_col], k + 1, "_copy"
    )
    eligible = checkpoint(_with_search_radius(eligible, axes, k))
    # Cell sizes are powers of two between _EPSILON and the width of the space: about 45 at most.
    cell_sizes = [row["_size"] for row in eligible.select("_size").distinct().collect()]

    def cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate / F.col("_size"))

    probes = eligible.filter(F.col("_copy") == 1).select(*axes, "_radius", "_size")
    for axis in axes:
        cell_range = F.sequence(
            *(cell_index(F.col(axis) + sign * F.col("_radius")) for sign in (-1, 1))
        )
        probes = probes.withColumn(f"_cell_{axis}", F.explode(cell_range))
    peers = eligible.withColumn(
        "_size", F.explode(F.lit(cell_sizes).cast("array<double>"))
    ).select(
        "_size",
        *(cell_index(F.col(axis)).alias(f"_cell_{axis}") for axis in axes),
        F.col(id_col).alias("peer_id"),
        F.struct(*axes).alias("_peer"),
    )
    candidates = (
        probes.join(peers, ["_size", *(f"_cell_{axis}" for axis in axes)])
        .withColumn("distance", _distance(axes, F.col("_peer")))
        .filter(F.col("distance") <= F.col("_radius"))
        .select(*axes, "distance", "peer_id")
    )
    nearest = (
        top_n_per_key(candidates, axes, ["distance", "peer_id"], k + 1, "_place")
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer_id"))).alias(
                "_nearest"
            )
        )
    )
    excluding_self = F.filter("_nearest", lambda peer: peer["peer_id"] != F.col(id_col))
    ranked = lookup(points, nearest, axes).select(
        id_col, F.posexplode(F.slice(excluding_self, 1, k)).alias("_n", "peer")
    )
    return ranked.select(
        id_col, "peer.peer_id", "peer.distance", (F.col("_n") + 1).alias("peer_rank")
    )


def _with_search_radius(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add a ``_radius`` that contains ``k`` other points and a cell ``_size`` that spans it."""
    sort_cols = ["_z", *axes]
    sliced = with_range_slices(points.withColumn("_z", _z_order(axes)), sort_cols)
    window = Window.partitionBy("_slice").orderBy(*sort_cols).rowsBetween(-2 * k, 2 * k)
    distances = F.sort_array(F.transform("_near", lambda peer: _distance(axes, peer)))
    max_distance = F.lit(2 * math.sqrt(len(axes)))
    return (
        sliced.withColumn("_near", F.collect_list(F.struct(*axes)).over(window))
        .withColumn("_radius", F.coalesce(F.get(distances, k), max_distance) + _EPSILON)
        .withColumn("_size", F.pow(2.0, F.ceil(F.log2("_radius")) + 1))
        .select(*points.columns, "_radius", "_size")
    )


def _z_order(axes: Sequence[str]) -> Column:
    """Compute the Z-order (Morton) code by interleaving the coordinates' leading bits."""
    bits = 60 // len(axes)
    quantized = [f"bigint(({axis} + 1) / 2 * {2**bits - 1})" for axis in axes]
    terms = [
        f"shiftleft(shiftright({coordinate}, {bit}) & 1, {bit * len(axes) + axis_index})"
        for bit in range(bits)
        for axis_index, coordinate in enumerate(quantized)
    ]
    return F.expr(" | ".join(terms))


def _distance(axes: Sequence[str], peer: Column) -> Column:
    deltas = [F.col(axis) - peer[axis] for axis in axes]
    return F.sqrt(sum(delta * delta for delta in deltas))

"""Near-duplicate embedding detection using one small-world graph index per shard.

Identical vectors are deduplicated first. The remaining vectors of each label are hash-partitioned
into shards of bounded size, and each shard is indexed once. Before an index is used, its recall is
measured against a brute-force scan and the search beam is widened until recall meets the target.
The label's vectors then query the indexes so that each pair of shards is compared once, and every
candidate pair is verified in double precision.

Tasks emit only link counts and a spanning forest, so a cluster of n near-duplicates produces O(n)
rows rather than O(n^2). On average a vector queries half the shards of its label, so labels should
be as fine-grained as possible.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays
from ledgerloom.llm.small_world import SmallWorld, paired_inner_products
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import lookup
from ledgerloom.scratch import checkpoint

_INITIAL_BEAM_WIDTH = 32
_RECALL_PROBES = 512
_QUERY_BATCH_SIZE = 256
_SHARDS_PER_TILE = 4  # Number of query shards that share one copy of a graph
_TYPICAL_DIMENSIONS = 128
_ROUNDING_TOLERANCE = (
    1e-4  # The search runs in float32, so relax its threshold slightly
)
_SHARD_SCHEMA = (
    "space binary, shard long, n_shards long, beam int,"
    " ids binary, copies binary, vectors binary, links binary"
)
_LINK_SCHEMA = pa.schema({"id": pa.int64(), "n_links": pa.int64(), "root": pa.int64()})


def find_similar_vector_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    shard_rows: int = 32768,
    min_recall: float = 0.995,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked only if they have the same ``label`` and the cosine similarity of their
    ``embedding`` is at least ``threshold``. There are no false positives, and each shard is tuned
    to a measured recall of ``min_recall``. ``component_id`` is the smallest id in the connected
    component, and the row with that id is kept.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or
    contains a null or non-finite value. Vectors of different lengths are not compared. Repeated
    rows count as ordinary duplicates. Other columns are ignored, and empty input returns no rows.

    A shard holds about ``shard_rows`` vectors of up to 128 dimensions, or fewer if they are wider.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1.")
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < float("inf"))
        & F.exists(vector, lambda x: x != 0)
    )
    space = F.concat_ws(":", F.size(vector), F.col("label").cast("string")).cast(
        "binary"
    )
    digest = F.struct(
        space.alias("space"), F.xxhash64(vector), F.xxhash64(F.reverse(vector), space)
    )
    hashed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, digest).alias("digest"),
        vector.alias("vector"),
    )
    distinct_vectors = checkpoint(
        hashed_vectors.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    points = _assign_shards(
        distinct_vectors.select("digest.space", "id", "copies", "vector"), shard_rows
    )
    graphs = _repartition_and_group(points, "space", "shard").applyInArrow(
        lambda shard: _index_shard(threshold, min_recall, shard), _SHARD_SCHEMA
    )
    links = checkpoint(_find_links(points, checkpoint(graphs), threshold))

    components = connected_components(links.select("id", "root")).toDF(
        "id", "component"
    )
    groups = (
        distinct_vectors.join(
            links.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left"
        )
        .join(components, "id", "left")
        .select(
            "digest",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return lookup(hashed_vectors.drop("vector"), groups, ["digest"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _assign_shards(points: DataFrame, shard_rows: int) -> DataFrame:
    weighted_rows = (
        F.sum(F.greatest(F.size("vector"), F.lit(_TYPICAL_DIMENSIONS)))
        / _TYPICAL_DIMENSIONS
    )
    shard_counts = points.groupBy("space").agg(
        F.ceil(weighted_rows / shard_rows).alias("n_shards")
    )
    with_shard_counts = lookup(points, shard_counts, ["space"], "inner")
    return with_shard_counts.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.col("n_shards"))
    )


def _find_links(points: DataFrame, graphs: DataFrame, threshold: float) -> DataFrame:
    """Query each vector against the graphs of its own shard and all lower-numbered shards."""

    def get_tile_index(shard_expr: str) -> Column:
        return F.expr(f"({shard_expr}) div {_SHARDS_PER_TILE}")

    tile_key = ("space", "met", "turn")
    replicated_graphs = graphs.withColumnRenamed("shard", "met").withColumn(
        "turn",
        F.explode(F.sequence(get_tile_index("met"), get_tile_index("n_shards - 1"))),
    )
    target_shard = F.explode(F.sequence(F.lit(0), "shard")).alias("met")
    queries = points.select(
        "*", target_shard, get_tile_index("shard").alias("turn")
    ).drop("n_shards")
    return (
        _repartition_and_group(replicated_graphs, *tile_key)
        .cogroup(_repartition_and_group(queries, *tile_key))
        .applyInArrow(
            lambda graph, tile_queries: _link_tile(threshold, graph, tile_queries),
            "id long, n_links long, root long",
        )
    )


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group by ``keys`` without AQE partition coalescing, as groups are small but CPU-heavy."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


class AuditedIndex(NamedTuple):
    """A recall-tuned index: float64 unit ``vectors``, their graph and the search ``beam`` width."""

    vectors: np.ndarray
    graph: SmallWorld
    beam: int

    @classmethod
    def build(
        cls, vectors: np.ndarray, threshold: float, min_recall: float
    ) -> "AuditedIndex":
        """Index pre-shuffled vectors, doubling the beam width until ``min_recall`` is reached."""
        index = cls(
            vectors, SmallWorld.build(vectors.astype(np.float32)), _INITIAL_BEAM_WIDTH
        )
        while index.beam < len(vectors) and index.recall(threshold) < min_recall:
            index = index._replace(beam=2 * index.beam)
        return index

    def matches(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query, node) index pairs verified in double precision."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            batch_float32 = batch.astype(np.float32)
            query, node = self.graph.within(
                batch_float32, threshold - _ROUNDING_TOLERANCE, self.beam
            )
            is_match = (
                paired_inner_products(batch, self.vectors, query, node) >= threshold
            )
            yield start + query[is_match], node[is_match]

    def recall(self, threshold: float) -> float:
        """Estimate mean recall by comparing probe query results with a brute-force scan.

        Real matches may be too rare to measure, so each probe is an indexed vector rotated in a
        random direction until its similarity to the original is just above the threshold.
        """
        rng = np.random.default_rng(self.beam)
        samples = self.vectors[rng.permutation(len(self.vectors))[:_RECALL_PROBES]]
        noise = rng.normal(size=samples.shape)
        orthogonal = _normalize_rows(
            noise - samples * (noise * samples).sum(axis=1, keepdims=True)
        )
        angle = 0.99 * np.arccos(threshold)
        probes = _normalize_rows(np.cos(angle) * samples + np.sin(angle) * orthogonal)
        matched_probes = np.concatenate(
            [query for query, _ in self.matches(probes, threshold)]
        )
        exact_masks = (
            batch @ self.vectors.T >= threshold for batch in np.array_split(probes, 16)
        )
        exact_counts = np.concatenate([mask.sum(axis=1) for mask in exact_masks])
        return float(
            np.mean(
                np.bincount(matched_probes, minlength=len(probes))
                / np.maximum(exact_counts, 1)
            )
        )


def _read_points(points: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, copy counts and L2-normalized vectors as NumPy arrays."""
    vectors = (
        points["vector"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    )
    vectors = _normalize_rows(vectors / np.abs(vectors).max(axis=1, keepdims=True))
    return points["id"].to_numpy(), points["copies"].to_numpy(), vectors


def _index_shard(threshold: float, min_recall: float, points: pa.Table) -> pa.Table:
    """Index a shard and serialize it as one row, including its graph and tuned beam width."""
    shuffled = points.take(np.argsort(arrays.mix64(points["id"].to_numpy())))
    ids, copies, vectors = _read_points(shuffled)
    index = AuditedIndex.build(vectors, threshold, min_recall)
    index_arrays = {
        "ids": ids,
        "copies": copies,
        "vectors": vectors,
        "links": index.graph.links,
    }
    return pa.table(
        {name: points[name][:1] for name in ("space", "shard", "n_shards")}
        | {"beam": pa.array([index.beam], pa.int32())}
        | {name: [values.tobytes()] for name, values in index_arrays.items()}
    )


def _link_tile(threshold: float, graph: pa.Table, queries: pa.Table) -> pa.Table:
    """Return the link count and union-find ``root`` of each linked node and query in a tile.

    Two vectors in the same shard both query its graph, so to avoid double counting, only the match
    found by the later one in hash order is used.
    """
    if not len(graph) or not len(queries):
        return _LINK_SCHEMA.empty_table()
    (shard,) = graph.to_pylist()
    node_ids, node_copies = (
        np.frombuffer(shard[name], np.int64) for name in ("ids", "copies")
    )
    vectors = np.frombuffer(shard["vectors"]).reshape(len(node_ids), -1)
    search_graph = SmallWorld.restore(
        vectors.astype(np.float32), np.frombuffer(shard["links"], np.int32)
    )
    query_ids, query_copies, query_vectors = _read_points(queries)
    is_cross_shard = queries["shard"].to_numpy() != shard["met"]

    ids = np.append(node_ids, query_ids)
    copies = np.append(node_copies, query_copies)
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    id_hashes = arrays.mix64(ids)
    for query, node in AuditedIndex(vectors, search_graph, shard["beam"]).matches(
        query_vectors, threshold
    ):
        should_count = is_cross_shard[query] | (
            id_hashes[len(node_ids) + query] > id_hashes[node]
        )
        src = len(node_ids) + query[should_count]
        dst = node[should_count]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = _union_components(roots, src, dst)
    is_linked = n_links > 0
    return pa.table(
        [ids[is_linked], n_links[is_linked], ids[roots[is_linked]]], schema=_LINK_SCHEMA
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union all edges and return each node's root, the smallest index in its component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src, dst = src[is_disjoint], dst[is_disjoint]
        low, high = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)

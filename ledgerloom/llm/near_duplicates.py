"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by the index
keys of ``signatures.SketchScheme``, so any two within the Hamming radius share at least one bucket.
A candidate pair becomes an edge only after verification against the full shingle sets.

A bucket of n near duplicates has O(n^2) pairs, but n edges are enough to connect it. The first pass
therefore compares each member only with the bucket's most central member (a star graph). The second
pass takes buckets that still span multiple components and compares their members across components,
in tiles of bounded size. No edge that could merge two components is skipped.

Templates and frequently quoted passages also produce large buckets, but no edges. For documents
that look affected, we count exclusive shingles: those absent from every document in another
component. Two texts differ by at least the exclusive shingles of both, which gives a similarity
bound that prunes most of these documents without pairwise comparison.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays
from ledgerloom.llm.pair_checks import verify_candidate_pairs
from ledgerloom.llm.signatures import SIGNATURE_TYPE, SketchScheme
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import lookup
from ledgerloom.scratch import checkpoint


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words; a shorter text is a single shingle. Two documents
    are connected if the Jaccard similarity of their sets is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and that document is kept.

    Null or blank texts have no shingles and no edges. Rows with a null id have no edges, get a null
    component, and are kept. Rows that share an id each produce an output row in the same component.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    scheme = SketchScheme(shingle_words, Fraction(str(threshold)))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    )
    signature_col = arrays.block_udf(scheme.sketch, SIGNATURE_TYPE)("text").alias(
        "sketched"
    )
    signatures = checkpoint(
        texts.select("id", signature_col).select("id", "sketched.*")
    )
    unique_signatures = checkpoint(
        signatures.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    )
    canonical_ids = unique_signatures.select("digest", F.col("id").alias("other"))
    exact_edges = lookup(
        signatures.select("digest", "id"), canonical_ids, ["digest"], "inner"
    )
    exact_edges = exact_edges.select("id", "other").filter(
        F.col("id") != F.col("other")
    )

    members = checkpoint(_find_shared_buckets(unique_signatures, scheme))
    centrality = members.groupBy("id").agg(F.sum("size").alias("crowd"))
    candidates = checkpoint(
        unique_signatures.join(centrality, "id").select("id", "crowd", "sketch")
    )
    candidate_texts = checkpoint(texts.join(candidates.select("id"), "id", "left_semi"))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return checkpoint(
            verify_candidate_pairs(
                checkpoint(pairs), candidate_texts, scheme, tile_rows
            )
        )

    def merge_components(pairs: DataFrame, known_edges: DataFrame) -> DataFrame:
        return connected_components(
            pairs.filter("similar").drop("similar").union(known_edges)
        )

    star_pairs = verify_pairs(_build_star_pairs(members, candidates, scheme))
    components = merge_components(star_pairs, exact_edges)
    unresolved = checkpoint(_find_unresolved_members(members, components))
    suspect_docs = checkpoint(_find_suspect_members(unresolved, star_pairs, tile_rows))
    if not suspect_docs.isEmpty():
        overlap_counts = checkpoint(
            _count_shingle_overlap(suspect_docs, candidate_texts, scheme)
        )
        unresolved = checkpoint(
            _prune_unmatchable_members(unresolved, overlap_counts, scheme)
        )
    cross_pairs = _find_cross_component_pairs(unresolved, candidates, scheme, tile_rows)
    components = merge_components(verify_pairs(cross_pairs), components)

    component_id = F.coalesce("component", "id")
    return signatures.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving the input columns.

    Rows with the same id and text are deduplicated, even if the id is null. Null and blank texts
    are kept, and empty input returns no rows.
    """
    duplicates = find_near_duplicate_groups(docs, shingle_words, threshold).filter(
        ~F.col("kept")
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(duplicates, F.col("id") == F.col("doc_id"), "left_anti")
        .withColumn("text_hash", F.xxhash64("row.text"))
        .dropDuplicates(["id", "text_hash"])
        .select("row.*")
    )


def _find_shared_buckets(signatures: DataFrame, scheme: SketchScheme) -> DataFrame:
    """Return ``key``, ``id`` and bucket ``size`` for buckets with at least two members."""
    index_keys_udf = arrays.block_udf(scheme.index_keys, pa.list_(pa.int64()))
    index = signatures.select("id", index_keys_udf("sketch").alias("keys"))
    index = index.select("id", F.explode_outer("keys").alias("key"))
    bucket_sizes = (
        index.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    return lookup(index, bucket_sizes, ["key"], "inner")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its ``component``.

    ``n_apart`` is the number of bucket members outside the bucket's largest component.
    """
    labeled = members.join(components, F.col("id") == F.col("node"), "left")
    labeled = labeled.select(
        "key", "id", F.coalesce("component", "id").alias("component")
    )
    bucket_stats = (
        labeled.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg((F.sum("count") - F.max("count")).alias("n_apart"))
    )
    return lookup(labeled, bucket_stats.filter(F.col("n_apart") > 0), ["key"], "inner")


def _find_suspect_members(
    unresolved: DataFrame, star_pairs: DataFrame, tile_rows: int
) -> DataFrame:
    """Return members that are in a false-positive pair or in a bucket that needs many tiles."""
    false_positives = star_pairs.filter(~F.col("similar")).select(
        F.explode(F.array("id", "other")).alias("id")
    )
    large_buckets = unresolved.filter(F.col("n_apart") > tile_rows)
    docs = unresolved.select("id", "component").distinct()
    return docs.join(false_positives.union(large_buckets.select("id")).distinct(), "id")


def _count_shingle_overlap(
    docs: DataFrame, texts: DataFrame, scheme: SketchScheme
) -> DataFrame:
    """Count each document's shared (``n_shared``) and exclusive (``n_own``) shingles.

    A shingle is shared if it also occurs in one of ``docs`` in another component. If an id has
    multiple texts, each count takes the value most favorable to a match, so pruning stays safe.
    """
    shingles_udf = arrays.block_udf(scheme.shingle_lists, pa.list_(pa.int64()))
    doc_shingles = (
        texts.join(docs, "id")
        .withColumn("version", F.xxhash64("text"))
        .dropDuplicates(["id", "version"])
        .select("id", "version", "component", shingles_udf("text").alias("set"))
        .withColumn("shingle", F.explode_outer("set"))
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("is_shared"))
        .filter("is_shared")
    )
    return (
        lookup(
            doc_shingles.select("id", "version", "shingle"),
            shared_shingles,
            ["shingle"],
        )
        .groupBy("id", "version")
        .agg(
            F.count("is_shared").alias("n"),
            F.count_if(F.isnull("is_shared")).alias("own"),
        )
        .groupBy("id")
        .agg(F.max("n").alias("n_shared"), F.min("own").alias("n_own"))
    )


def _prune_unmatchable_members(
    members: DataFrame, overlap_counts: DataFrame, scheme: SketchScheme
) -> DataFrame:
    """Drop members whose Jaccard upper bound rules out a cross-component match in their bucket.

    The bound only applies when overlap counts are available for every member of the bucket.
    """
    with_counts = members.join(overlap_counts, "id", "left")
    min_exclusive = F.when(F.count("n_own") == F.count("*"), F.min("n_own")).alias(
        "least_own"
    )
    min_union_size = F.col("n_shared") + F.col("n_own") + F.col("least_own")
    numerator, denominator = scheme.threshold.as_integer_ratio()
    is_unmatchable = F.col("n_shared") * denominator < min_union_size * numerator
    bucket_stats = with_counts.groupBy("key").agg(min_exclusive).dropna()
    matchable = lookup(with_counts, bucket_stats, ["key"]).filter(
        ~is_unmatchable.eqNullSafe(True)
    )
    return matchable.select(members.columns)


def _build_star_pairs(
    members: DataFrame, candidates: DataFrame, scheme: SketchScheme
) -> DataFrame:
    """Pair each member with its bucket's hub, keeping the pairs that pass the sketch filter.

    The hub is the member with the largest total bucket size (``crowd``) across all its buckets.
    """
    hub_priority = F.struct("crowd", F.bitwise_not("id"))
    hubs = (
        members.join(candidates.select("id", "crowd"), "id")
        .groupBy("key")
        .agg(F.max_by("id", hub_priority).alias("other"))
    )
    pairs = lookup(members, hubs, ["key"], "inner").filter(
        F.col("id") != F.col("other")
    )
    may_link_udf = arrays.block_udf(scheme.may_link, pa.bool_())
    sketches = candidates.select("id", "sketch")
    return (
        pairs.select("id", "other")
        .distinct()
        .join(sketches.toDF("id", "left"), "id")
        .join(sketches.toDF("other", "right"), "other")
        .filter(may_link_udf("left", "right"))
        .select("id", "other")
    )


def _find_cross_component_pairs(
    members: DataFrame, candidates: DataFrame, scheme: SketchScheme, tile_rows: int
) -> DataFrame:
    """Return pairs that share a bucket, have close sketches and belong to different components.

    Each bucket is hash-partitioned into slots of about ``tile_rows`` members. The last slots hold
    the largest component and need no comparison with each other. Every other pair of slots is
    compared in one tile.
    """
    bucket_stats = (
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil(F.max("count") / tile_rows).alias("n_inside"),
            F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("n_outside"),
        )
        .filter(F.col("n_outside") > 0)
    )
    in_largest = F.col("component") == F.col("largest")
    id_hash = F.xxhash64("id")
    n_inside = F.col("n_inside")
    n_outside = F.col("n_outside")
    slot = F.when(in_largest, n_outside + F.pmod(id_hash, n_inside)).otherwise(
        F.pmod(id_hash, n_outside)
    )
    n_paired_slots = F.when(in_largest, n_outside).otherwise(n_outside + n_inside)
    tiles = (
        lookup(members, bucket_stats, ["key"], "inner")
        .join(candidates, "id")
        .withColumn("slot", slot)
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_slots - 1)))
        .groupBy(
            "key",
            F.least("slot", "met").alias("low"),
            F.greatest("slot", "met").alias("high"),
        )
        .agg(
            F.collect_list(F.struct("slot", "id", "component", "sketch")).alias(
                "members"
            )
        )
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, scheme), "id long, other long"
    ).distinct()


def _compare_tiles(
    scheme: SketchScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = arrays.flatten_lists(batch["members"])
        slots, ids, components = (
            members.field(name).to_numpy() for name in ("slot", "id", "component")
        )
        sketches, tile_ids = scheme.unpack(members.field("sketch")), arrays.owners(
            offsets
        )
        low_rows, high_rows = (
            np.flatnonzero(slots == batch[name].to_numpy()[tile_ids])
            for name in ("low", "high")
        )
        high_offsets = np.searchsorted(high_rows, offsets)
        pair_counts = np.diff(high_offsets)[tile_ids[low_rows]]
        for block in arrays.blocks(pair_counts, 1 << 14):
            left = np.repeat(low_rows[block], pair_counts[block])
            right = high_rows[
                arrays.concat_ranges(
                    high_offsets[tile_ids[low_rows[block]]], pair_counts[block]
                )
            ]
            is_unique_pair = (slots[left] != slots[right]) | (left < right)
            should_compare = is_unique_pair & (components[left] != components[right])
            left = left[should_compare]
            right = right[should_compare]
            is_close = scheme.are_close(sketches[left], sketches[right])
            if is_close.any():
                min_ids, max_ids = np.sort(
                    [ids[left[is_close]], ids[right[is_close]]], axis=0
                )
                yield pa.record_batch({"id": max_ids, "other": min_ids})

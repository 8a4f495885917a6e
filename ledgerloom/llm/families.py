"""Cluster exact and near duplicates into families that share one weight, so no text dominates.

A text's MinHash sketch holds the minimum hash of its word trigrams under each of 16 hash functions.
Texts with the same first hash are candidate duplicates. A candidate joins the family of the most
frequent sketch in its bucket only if at least half of the 16 hashes match, so a shared phrase alone
does not form a family. No rows are dropped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays
from ledgerloom.llm.terms import TermOccurrences
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.merge import latest

SKETCH_TYPE = pa.list_(pa.int32())

_N_HASHES = 16


def compute_sketches(occurrences: TermOccurrences) -> pa.Array:
    """Compute the MinHash sketch of each text. All texts without words get the same sketch."""
    offsets = arrays.lengths_to_offsets(occurrences.n_words)
    row_indices = occurrences.row[: offsets[-1]]
    word_hashes = occurrences.term[: offsets[-1]].view(np.uint64)
    trigram_hashes = word_hashes.copy()
    for lag in (1, 2):
        is_same_text = row_indices[lag:] == row_indices[:-lag]
        trigram_hashes = arrays.mix64(trigram_hashes)
        trigram_hashes[lag:] += word_hashes[:-lag] * is_same_text
    trigram_hashes = arrays.mix64(trigram_hashes)
    has_words = occurrences.n_words > 0
    min_hashes = np.zeros((len(occurrences.n_words), _N_HASHES), np.uint64)
    starts = offsets[:-1][has_words]
    for hash_index, multiplier in enumerate(arrays.mix64(np.arange(_N_HASHES)) | 1):
        min_hashes[has_words, hash_index] = np.minimum.reduceat(
            trigram_hashes * multiplier, starts
        )
    values = arrays.mix64(min_hashes).astype(np.int32).ravel()
    return pa.ListArray.from_arrays(_N_HASHES * np.arange(len(min_hashes) + 1), values)


def with_family_ids(df: DataFrame) -> DataFrame:
    """Replace each row's ``sketch`` with its ``family`` id. The input is scanned twice."""
    bucketed_df = df.withColumn("_suspicion", F.col("sketch")[0])
    candidate_buckets_df = (
        bucketed_df.groupBy("_suspicion")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    sketch_counts_df = bucketed_df.groupBy("_suspicion", "sketch").count()
    representatives_df = latest(
        sketch_counts_df, ["_suspicion"], ["count", "sketch"]
    ).join(candidate_buckets_df, "_suspicion")
    joined_df = lookup(
        bucketed_df,
        representatives_df.selectExpr("_suspicion", "sketch AS _leader"),
        ["_suspicion"],
    )
    is_near_duplicate = 2 * F.size(F.array_intersect("sketch", "_leader")) >= _N_HASHES
    family_id = F.xxhash64(
        F.when(is_near_duplicate, F.col("_leader")).otherwise(F.col("sketch"))
    )
    return joined_df.withColumn("family", family_id).drop(
        "sketch", "_suspicion", "_leader"
    )


def with_family_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` that sums to 1 within each ``family``. The input is scanned twice."""
    family_sizes_df = (
        df.groupBy("family").agg(F.count("*").alias("_size")).filter(F.col("_size") > 1)
    )
    weight = 1 / F.coalesce("_size", F.lit(1))
    return (
        lookup(df, family_sizes_df, ["family"])
        .withColumn("weight", weight)
        .drop("_size")
    )

"""Verify candidate pairs against their full shingle sets without shuffling both texts per pair.

The left document of each pair is assigned to a tile by an anchor key: the minimum neighbor of its
minimum neighbor. This co-locates documents that have many neighbors in common. As in a hash join, a
task holds one tile's shingle sets in memory (the build side) and streams each neighbor through once
(the probe side), regardless of how many pairs that neighbor appears in.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm import arrays
from ledgerloom.llm.signatures import SketchScheme
from ledgerloom.operators.joins import lookup

_TILE = ("anchor", "slot")
_CHECKED = pa.schema({"id": pa.int64(), "other": pa.int64(), "similar": pa.bool_()})


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, scheme: SketchScheme, tile_rows: int
) -> DataFrame:
    """Flag whether the ``texts`` of each distinct (``id``, ``other``) pair are ``similar``.

    Each tile holds about ``tile_rows`` documents. ``pairs`` is scanned multiple times.
    """
    tiled_texts = tile_texts(pairs, texts, tile_rows).repartition(*_TILE)
    tiled_texts = tiled_texts.sortWithinPartitions(
        *_TILE, F.col("partners").isNotNull()
    )
    return tiled_texts.mapInArrow(
        partial(_verify_tiles, scheme), from_arrow_schema(_CHECKED)
    )


def tile_texts(pairs: DataFrame, texts: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each text to its own tile and to every tile where it has ``partners`` to probe."""
    min_neighbors = pairs.groupBy("id").agg(F.min("other").alias("partner"))
    two_hop = lookup(
        min_neighbors, min_neighbors.toDF("partner", "onward"), ["partner"]
    )
    anchors = two_hop.select("id", F.coalesce("onward", "partner").alias("anchor"))
    slot_counts = anchors.groupBy("anchor").agg(
        F.ceil(F.count("*") / tile_rows).alias("n_slots")
    )
    slot = F.zeroifnull(F.pmod(F.xxhash64("id"), F.col("n_slots"))).alias("slot")
    with_slot_counts = lookup(
        anchors, slot_counts.where(F.col("n_slots") > 1), ["anchor"]
    )
    build_side = with_slot_counts.select("anchor", slot, "id")
    probe_side = (
        pairs.join(build_side, "id")
        .groupBy(*_TILE, "other")
        .agg(F.collect_list("id").alias("partners"))
        .withColumnRenamed("other", "id")
    )
    return build_side.unionByName(probe_side, allowMissingColumns=True).join(
        texts, "id"
    )


def _verify_tiles(
    scheme: SketchScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_tile, build_sets = None, defaultdict(list)
    for batch in batches:
        for block in arrays.iter_block_slices(batch["text"]):
            columns = (
                batch[name][block].to_pylist() for name in (*_TILE, "id", "partners")
            )
            shingle_sets = scheme.shingle_sets(batch["text"][block])
            results = []
            for *tile, doc_id, partner_ids, shingles in zip(*columns, shingle_sets):
                if tile != current_tile:
                    current_tile, build_sets = tile, defaultdict(list)
                if partner_ids is None:
                    build_sets[doc_id].append(shingles)
                for partner_id in partner_ids or ():
                    is_similar = any(
                        scheme.are_similar(build_set, shingles)
                        for build_set in build_sets[partner_id]
                    )
                    results.append(
                        {"id": partner_id, "other": doc_id, "similar": is_similar}
                    )
            yield pa.RecordBatch.from_pylist(results, _CHECKED)

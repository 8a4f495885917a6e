"""Tokenize documents and pack them into training sequences of bounded length.

A document is split only if it is longer than a sequence (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). The bin-packing plan is computed once for the whole corpus from its
length histogram, which has at most one row per possible length. Pieces are then ranked within each
length, using balanced partitions of the sort order, and joined to the plan's slots.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import arrays
from ledgerloom.llm.bin_plan import BinGroup, plan_bins
from ledgerloom.llm.token_encoder import TokenEncoder
from ledgerloom.llm.word_cache import BLOCK_BYTES, worker_singleton
from ledgerloom.operators.ordering import with_row_number
from ledgerloom.scratch import materialize

MAX_SEQUENCE_TOKENS = 4096

_ID_BYTES = 4
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "start",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Every piece except a document's last is full. Null or empty
    text yields only ``eos_id``. Every row is processed regardless of its id or length, other
    columns are ignored, and empty input returns no rows.
    """
    get_encoder = worker_singleton(lambda: TokenEncoder(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrays.iter_block_slices(batch["text"], BLOCK_BYTES):
                token_ids, offsets = arrays.flatten_lists(
                    get_encoder().encode(batch["text"][block])
                )
                token_ids = np.insert(
                    token_ids.to_numpy().astype("<u4"), offsets[1:], eos_id
                )
                doc_lengths = np.diff(offsets) + 1
                n_pieces = -(-doc_lengths // capacity)
                row_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
                piece_idx = arrays.concat_ranges(0, n_pieces)
                piece_lengths = np.minimum(
                    doc_lengths[row_idx] - piece_idx * capacity, capacity
                )
                piece_bytes = arrays.to_binary_array(
                    token_ids, _ID_BYTES * arrays.lengths_to_offsets(piece_lengths)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block].take(row_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": piece_lengths,
                        "ids": piece_bytes.cast(pa.binary()),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Pieces of equal length are assigned in ``doc_id``, ``piece`` order, and duplicate rows each get
    their own position. Empty input returns no rows.
    """
    columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    materialized = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*columns).alias("all"),
        )
    )
    piece_keys = materialized.select("row", "all.doc_id", "all.piece", "all.length")
    histogram = (
        piece_keys.groupBy(F.coalesce("length", F.lit(0))).count().take(capacity + 1)
    )
    slots = _build_slot_table(pieces.sparkSession, plan_bins(dict(histogram), capacity))

    ranked = with_row_number(piece_keys, ["length"], ["doc_id", "piece", "row"], "rank")
    relative_rank = F.col("rank") - F.col("first_rank")
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (
                F.col("start") + relative_rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )
    return materialized.join(assignments, "row").select(
        "all.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and ordered ``doc_ids`` and ``offsets`` of each sequence."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_slot_table(spark: SparkSession, plan: list[BinGroup]) -> DataFrame:
    """Map each length's rank ranges to sequences. The sequence capacity bounds the table size."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for n_sequences, contents in plan:
        start = 0
        for length, per_sequence in contents:
            first_rank = assigned_counts[length] + 1
            rows.append(
                (
                    length,
                    first_rank,
                    first_rank + n_sequences * per_sequence,
                    per_sequence,
                    first_sequence,
                    start,
                )
            )
            assigned_counts[length] += n_sequences * per_sequence
            start += length * per_sequence
        first_sequence += n_sequences
    values = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS))
    return spark.createDataFrame(pa.table(list(values.T), names=_SLOT_COLUMNS))

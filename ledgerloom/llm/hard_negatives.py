"""Hard negatives for contrastive training, from exact integer scores of anchors against all rows.

A negative is hard if it scores nearly as well as a positive. One that scores as well or better is
more likely mislabelled, so each positive opens a window of scores somewhat below its own.

Anchors and candidates are dealt into blocks by a hash of their id, and every pair of blocks is one
tile and one task. Labels play no part in that, so a large label is no hot key. A task multiplies
its tile piece by piece and keeps only bounded heaps: one per anchor in the search for positives,
then one per window. The heaps of different tiles merge by keeping the best of their entries.
"""

import heapq
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays
from ledgerloom.llm.strassen import inner_products
from ledgerloom.operators.merge import top_n_per_key, latest
from ledgerloom.scratch import checkpoint, materialized

_NO_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_LENGTH = 9.2e18  # just below 2**63, so that every inner product fits
_ANCHOR_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[float, float] = (0.3, 0.9),
    scale: int = 256,
    block_rows: int = 32_768,
) -> DataFrame:
    """Training triples from ``vectors`` (vec_id, embedding, label); other columns are ignored.

    A component x counts as floor(scale * x), and a row's score is its inner product with the
    anchor. Higher scores come first, and ties go to the smaller id. An anchor's positives are the
    first ``n_positives`` other rows of its label. For each, the result holds the first
    ``n_negatives`` rows of other labels whose score lies within ``window`` times the positive's,
    both ends included: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. A positive that scores below zero has no window.

    A row takes no part if its id, label or vector is null, if a component is null or not finite, or
    if its score with itself would not fit in 64 bits. Short and empty vectors are filled with
    zeros. Rows that share an id count once, as the one with the greatest label and vector. An empty
    table, or one without anchors, gives no rows.
    """
    shares = tuple(Fraction(str(share)) for share in window)
    if not 0 <= shares[0] < shares[1] <= 1 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "The window must rise within 0 to 1, and both counts must be positive."
        )
    with materialized(_quantize_vectors(vectors, is_anchor, scale)) as rows:
        anchors = rows.filter("is_anchor")
        candidates = rows.drop("is_anchor")
        tiling = _Tiling.covering(rows, block_rows)

        found = tiling.search(
            anchors,
            candidates,
            partial(_find_positives, n_positives),
            _POSITIVE_COLUMNS,
        )
        positives = (
            _merge_top_k(found, ["anchor_id"], "positive", n_positives)
            .groupBy(F.col("anchor_id").alias("id"))
            .agg(
                F.collect_list(F.struct("positive_id", "positive_score")).alias(
                    "positives"
                )
            )
        )
        search = partial(_find_negatives, n_negatives, shares)
        with_windows = checkpoint(anchors.join(positives, "id"))
        found = tiling.search(with_windows, candidates, search, _NEGATIVE_COLUMNS)
        triples = _merge_top_k(
            found, ["anchor_id", "positive_id"], "negative", n_negatives
        )
        return checkpoint(triples).select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("string").alias("label"),
        scaled.alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # A null component makes the sum null, and NaN is greater than any number.
    fits = (
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        < _MAX_SQUARED_LENGTH
    )
    usable = rows.dropna(subset=["id", "label"]).filter(fits)
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))
    return latest(whole, ["id"], ["label", "vector", "is_anchor"])


def _merge_top_k(entries: DataFrame, key: list[str], role: str, size: int) -> DataFrame:
    return top_n_per_key(
        entries, key, [F.desc(f"{role}_score"), f"{role}_id"], size, "rank"
    )


class _Tiling(NamedTuple):
    n_anchor_blocks: int
    n_candidate_blocks: int

    @classmethod
    def covering(cls, rows: DataFrame, block_rows: int) -> "_Tiling":
        """Blocks of about ``block_rows``, or smaller ones where cores would else stay idle."""
        n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
        n_anchor_blocks = 1 + n_anchors // block_rows
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            n_anchor_blocks, max(1 + n_rows // block_rows, n_cores // n_anchor_blocks)
        )

    def search(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        find: Callable[[pa.Table, pa.Table], list[np.ndarray]],
        columns: tuple[str, ...],
    ) -> DataFrame:
        """The heap entries that ``find`` leaves in every tile."""
        height, width = self

        def dealt(
            rows: DataFrame, n_blocks: int, spacing: int, n_met: int, stride: int
        ):
            first = F.pmod(F.hash("id"), F.lit(n_blocks)) * spacing
            tiles = F.sequence(first, first + (n_met - 1) * stride, F.lit(stride))
            copies = rows.withColumn("tile", F.explode(tiles))
            return copies.repartitionById(height * width, "tile").groupBy("tile")

        def in_tile(own: pa.Table, met: pa.Table) -> pa.Table:
            return pa.table(
                find(own.sort_by("label"), met.sort_by("id")), names=list(columns)
            )

        tiles = dealt(anchors, height, width, width, 1).cogroup(
            dealt(candidates, width, 1, height, width)
        )
        return tiles.applyInArrow(
            in_tile, ", ".join(f"{name} long" for name in columns)
        )


class _Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table, labels: pa.Array) -> "_Block":
        """Labels become their place among the given ones, or else -1."""
        components, offsets = arrays.flatten_lists(rows["vector"].combine_chunks())
        widths = np.diff(offsets)
        vectors = np.zeros((len(rows), widths.max(initial=0)), np.int64)
        vectors[np.arange(vectors.shape[1]) < widths[:, None]] = components.to_numpy()
        places = pc.index_in(rows["label"], labels).fill_null(-1)
        return cls(rows["id"].to_numpy(), places.to_numpy(), vectors)

    def take(self, rows: slice | np.ndarray) -> "_Block":
        return _Block(*(column[rows] for column in self))

    def pieces(self, size: int) -> Iterator[tuple[int, "_Block"]]:
        return (
            (at, self.take(slice(at, at + size)))
            for at in range(0, len(self.ids), size)
        )


class _TopKHeaps:
    """Numbered heaps that each keep their best ``size`` candidates, the worst at the root.

    Candidates must be offered in ascending order of id, so that a later one loses every tie.
    """

    def __init__(self, count: int, size: int) -> None:
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(count)]
        self._to_beat = np.full(count, _NO_SCORE)
        self._size = size

    def offer(
        self, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray
    ) -> None:
        """Offer the allowed ones of each row of ``scores`` to the heaps from ``first`` on."""
        allowed = allowed & (scores > self._to_beat[first : first + len(scores), None])
        rows = np.flatnonzero(allowed.any(axis=1))
        scores = np.where(allowed[rows], scores[rows], _NO_SCORE)
        cut = max(0, len(ids) - self._size)
        bar = np.partition(scores, cut, axis=1)[:, cut, None]
        row, column = np.nonzero((scores >= bar) & allowed[rows])

        # However many tie at the bar, only the first few of them can enter a heap.
        tied = np.flatnonzero(scores[row, column] == bar[row, 0])
        surplus = tied[
            np.arange(len(tied)) - np.searchsorted(row[tied], row[tied]) >= self._size
        ]
        row = np.delete(row, surplus)
        column = np.delete(column, surplus)

        entries = zip(scores[row, column].tolist(), (~ids[column]).tolist())
        for number, entry in zip((first + rows[row]).tolist(), entries):
            heap = self._heaps[number]
            (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
                heap, entry
            )
        for number in (first + rows).tolist():
            if len(self._heaps[number]) == self._size:
                self._to_beat[number] = self._heaps[number][0][0]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The heap number, id and score of all that is kept."""
        kept = np.array(
            [entry for heap in self._heaps for entry in heap], np.int64
        ).reshape(-1, 2)
        numbers = arrays.owners(
            arrays.lengths_to_offsets([len(heap) for heap in self._heaps])
        )
        return numbers, ~kept[:, 1], kept[:, 0].copy()


def _find_positives(size: int, own: pa.Table, met: pa.Table) -> list[np.ndarray]:
    anchors, candidates = (
        _Block.read(rows, own["label"].unique()) for rows in (own, met)
    )
    heaps = _TopKHeaps(len(own), size)
    for first, piece in anchors.pieces(_ANCHOR_BATCH_SIZE):
        related = candidates.take(np.isin(candidates.labels, piece.labels))
        for _, others in related.pieces(_CANDIDATE_BATCH_SIZE):
            alike = (piece.labels[:, None] == others.labels) & (
                piece.ids[:, None] != others.ids
            )
            heaps.offer(
                first, inner_products(piece.vectors, others.vectors), alike, others.ids
            )
    anchor, ids, scores = heaps.entries()
    return [anchors.ids[anchor], ids, scores]


def _find_negatives(
    size: int, shares: tuple[Fraction, Fraction], own: pa.Table, met: pa.Table
) -> list[np.ndarray]:
    anchors, candidates = (
        _Block.read(rows, own["label"].unique()) for rows in (own, met)
    )
    positives, offsets = arrays.flatten_lists(own["positives"].combine_chunks())
    positive_ids, positive_scores = (field.to_numpy() for field in positives.flatten())
    anchor = arrays.owners(offsets)
    exact = positive_scores.astype(object)
    least = -(-exact * shares[0].numerator // shares[0].denominator).astype(np.int64)[
        :, None
    ]
    most = (exact * shares[1].numerator // shares[1].denominator).astype(np.int64)[
        :, None
    ]

    heaps = _TopKHeaps(len(positives), size)
    for first, piece in anchors.pieces(_ANCHOR_BATCH_SIZE):
        windows = slice(offsets[first], offsets[first + len(piece.ids)])
        for _, others in candidates.pieces(_CANDIDATE_BATCH_SIZE):
            scores = inner_products(piece.vectors, others.vectors)
            scores[piece.labels[:, None] == others.labels] = _NO_SCORE
            scores = scores[anchor[windows] - first]
            inside = (scores >= least[windows]) & (scores <= most[windows])
            heaps.offer(windows.start, scores, inside, others.ids)
    place, ids, scores = heaps.entries()
    return [
        anchors.ids[anchor[place]],
        positive_ids[place],
        positive_scores[place],
        ids,
        scores,
    ]

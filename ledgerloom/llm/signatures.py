"""Shingle sets, b-bit MinHash signatures and multi-index hashing keys.

Signatures are compared by Hamming distance. When split into m chunks, two signatures at a distance
below 2m must have a chunk with at most one mismatch (Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing", 2012). Each chunk is therefore indexed once per possible
mismatch position, with that position omitted from the key.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm import arrays

SIGNATURE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "sketch": pa.binary()}
)

_SYMBOL_DTYPE = np.uint16  # Keep b = 16 bits of each MinHash value
_PARITY_BITS = 1024
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SketchScheme:
    """MinHash sketching and comparison for a given shingle size and Jaccard threshold.

    ``max_miss`` bounds the false negative rate: the probability that a pair exactly at the
    threshold falls outside the Hamming radius. The rate drops sharply for more similar pairs.
    """

    shingle_words: int
    threshold: Fraction
    n_hashes: int = 80
    max_miss: float = 1e-4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or not self.chunk_size:
            raise ValueError(
                "These shingles, threshold and signatures cannot be indexed."
            )

    @cached_property
    def chunk_size(self) -> int:
        """The largest (most selective) chunk size whose radius satisfies ``max_miss``."""
        n, p_match = self.n_hashes, float(self.threshold)
        distance_pmf = [
            math.comb(n, d) * (1 - p_match) ** d * p_match ** (n - d)
            for d in range(n + 1)
        ]
        sizes = (size for size in range(2, n + 1) if n % size == 0)
        return max(
            (s for s in sizes if sum(distance_pmf[2 * (n // s) :]) <= self.max_miss),
            default=0,
        )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return 2 * (self.n_hashes // self.chunk_size) - 1

    @cached_property
    def layout(self) -> np.dtype:
        """The sketch dtype: set size, signature, and the parity of each hash bucket's count."""
        return np.dtype(
            [
                ("size", np.int64),
                ("signature", _SYMBOL_DTYPE, self.n_hashes),
                ("parity", np.uint64, _PARITY_BITS // 64),
            ]
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
        starts, ends = arrays.find_true_runs(
            (data != 32) & ((data < 9) | (data > 13)), offsets
        )
        word_hashes = arrays.hash_slices(data, starts, ends)
        word_offsets = np.searchsorted(starts, offsets)
        row, shingles = arrays.owners(word_offsets), word_hashes.copy()
        for shift in range(1, self.shingle_words):
            shingles = arrays.mix64(shingles)
            shingles[:-shift] += word_hashes[shift:] * (row[shift:] == row[:-shift])
        shingles = arrays.mix64(shingles)
        return [
            arrays.distinct(
                shingles[start:end][: max(1, end - start - self.shingle_words + 1)]
            )
            for start, end in pairwise(word_offsets.tolist())
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` as Arrow lists of signed 64-bit integers."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)]
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, shingle set ``digest`` and serialized ``sketch``."""
        sets = self.shingle_sets(texts)
        multipliers = (arrays.mix64(np.arange(self.n_hashes)) | 1)[:, None]
        minhashes = np.full(
            (len(sets), self.n_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        parity = np.zeros((len(sets), _PARITY_BITS), np.uint8)
        for shingles, row_minhashes, row_parity in zip(sets, minhashes, parity):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = shingles[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(row_minhashes, permuted.min(axis=1), out=row_minhashes)
            row_parity[:] = (
                np.bincount(
                    shingles.view(np.int64) & _PARITY_BITS - 1, None, _PARITY_BITS
                )
                & 1
            )

        sketches = np.zeros(len(sets), self.layout)
        sketches["size"] = sizes = [len(shingles) for shingles in sets]
        sketches["signature"] = arrays.mix64(minhashes).astype(_SYMBOL_DTYPE)
        sketches["parity"] = np.packbits(parity, axis=1).view(np.uint64)
        packed = arrays.to_binary_array(
            sketches.view(np.uint8), sketches.itemsize * np.r_[: len(sets) + 1]
        )
        digests = [blake2b(shingles, digest_size=16).digest() for shingles in sets]
        return pa.StructArray.from_arrays(
            [sizes, digests, packed], SIGNATURE_TYPE.names
        )

    def unpack(self, sketches: pa.Array) -> np.ndarray:
        """Deserialize sketches into a NumPy structured array."""
        return arrays.flatten_bytes(sketches)[0].view(self.layout)

    def index_keys(self, sketches: pa.Array) -> pa.Array:
        """Return one key per position of each signature: a hash of the rest of its chunk."""
        symbols = self.unpack(sketches)["signature"].astype(np.int64)
        position_hashes = arrays.mix64(np.arange(self.n_hashes) << 32 | symbols)
        chunks = position_hashes.reshape(len(symbols), -1, self.chunk_size)
        keys = (chunks.sum(axis=2, keepdims=True) - chunks).ravel().view(np.int64)
        return pa.ListArray.from_arrays(
            self.n_hashes * np.arange(len(symbols) + 1), keys
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check which sketch pairs are within the Hamming radius and could meet the threshold.

        The number of differing parity bits and the difference in set sizes are both lower bounds on
        the size of the symmetric difference. Filtering on them adds no false negatives and avoids
        the exact comparison for most short texts.
        """
        distance = (left["signature"] != right["signature"]).sum(axis=1)
        parity_distance = np.bitwise_count(left["parity"] ^ right["parity"]).sum(
            axis=1, dtype=np.int64
        )
        min_diff_size = np.maximum(
            parity_distance, np.abs(left["size"] - right["size"])
        )
        return (distance <= self.radius) & self._reaches(
            left["size"] + right["size"], min_diff_size
        )

    def may_link(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Apply ``are_close`` to serialized sketches."""
        return pa.array(self.are_close(self.unpack(left), self.unpack(right)))

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(
            np.concatenate([left, right]), kind="stable"
        )  # Merges the two sorted runs
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return bool(n_shared and self._reaches(len(merged), len(merged) - 2 * n_shared))

    def _reaches(self, total_size: np.ndarray, diff_size: np.ndarray) -> np.ndarray:
        """Test the threshold in integer arithmetic, given total and symmetric difference sizes."""
        twice_intersection = total_size - diff_size
        twice_union = total_size + diff_size
        return (
            self.threshold.denominator * twice_intersection
            >= self.threshold.numerator * twice_union
        )

"""Order MinHash document fingerprints, a locality-sensitive hash for edit distance.

Each k-mer of a text (eight bytes here) is tagged with its number of earlier occurrences. For each
of 128 hash functions, the two tagged k-mers with the smallest hashes are sorted by position and
hashed together (Marcais et al., "Locality-sensitive hashing for the edit distance", 2019). Unlike
with plain MinHash, both reordering and repeating passages lower the similarity of two fingerprints.

The hash functions are rotations of one base hash, ``(h - c) mod 2**32`` for evenly spaced ``c``. A
single sort therefore gives all the minima, which are distinct k-mers when the text has enough.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm import arrays

N_TUPLES = 128
TUPLE_DIGITS = 4

_KMER_BYTES = 8
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def compute_fingerprint(text: Column, tuple_size: int = 2) -> Column:
    """Compute a 512-digit hex fingerprint of the full text. Equal texts get equal fingerprints.

    Null is treated as empty. A text shorter than a k-mer counts as a single k-mer, and a text with
    fewer than ``tuple_size`` k-mers uses all of them in every tuple. Hash ties are broken by
    earliest position. Rows are processed independently and without truncation, so empty input
    produces no rows.
    """

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(texts)
        hashes_per_text = (
            hash_kmer_occurrences(data[start:end])
            for start, end in pairwise(offsets.tolist())
        )
        return pa.array(
            [
                _hash_tuples_to_hex(
                    hashes[select_ordered_minhash_positions(hashes, tuple_size)]
                )
                for hashes in hashes_per_text
            ]
        )

    return arrays.block_udf(fingerprint_block, pa.string())(text.cast("string"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples (0 to 1), or null if either fingerprint is null."""
    left_tuples, right_tuples = (
        F.regexp_extract_all(c, F.lit("." * TUPLE_DIGITS), 0) for c in (left, right)
    )
    matches = F.zip_with(left_tuples, right_tuples, lambda a, b: (a == b).cast("int"))
    return F.aggregate(matches, F.lit(0), lambda acc, x: acc + x) / N_TUPLES


def hash_kmer_occurrences(text: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its number of earlier occurrences, in text order."""
    if len(text) < _KMER_BYTES:
        return arrays.mix64(
            np.array([int.from_bytes(b"\x01" + text.tobytes())], np.uint64)
        )
    kmer_hashes = arrays.mix64(arrays.sliding_uint64(text)[: 1 - _KMER_BYTES])
    sorted_keys = _sort_by_hash_and_position(kmer_hashes)
    indices = np.arange(len(kmer_hashes), dtype=np.uint64)
    prior_counts = indices - np.maximum.accumulate(
        arrays.flag_run_starts(sorted_keys >> 32) * indices
    )
    repeat_indices = np.flatnonzero(prior_counts > 0)
    positions = sorted_keys[repeat_indices] & _POSITION_MASK
    kmer_hashes[positions] = arrays.mix64(
        kmer_hashes[positions] + prior_counts[repeat_indices]
    )
    return kmer_hashes


def select_ordered_minhash_positions(
    kmer_hashes: np.ndarray, tuple_size: int
) -> np.ndarray:
    """Return, per hash function, the sorted positions of the k-mers with the smallest hashes."""
    sorted_keys = _sort_by_hash_and_position(kmer_hashes)
    rotations = np.arange(N_TUPLES, dtype=np.uint64) * np.uint64(2**64 // N_TUPLES)
    ranks = np.searchsorted(sorted_keys, rotations)[:, None] + np.arange(
        min(tuple_size, len(kmer_hashes))
    )
    return np.sort(sorted_keys[ranks % len(kmer_hashes)] & _POSITION_MASK, axis=1)


def _sort_by_hash_and_position(kmer_hashes: np.ndarray) -> np.ndarray:
    """Return sorted keys that pack each hash's upper 32 bits above the k-mer's position."""
    return np.sort(
        kmer_hashes & ~_POSITION_MASK | np.arange(len(kmer_hashes), dtype=np.uint64)
    )


def _hash_tuples_to_hex(tuples: np.ndarray) -> str:
    tuple_hashes = np.zeros(N_TUPLES, np.uint64)
    for kmer_hashes in tuples.T:
        tuple_hashes = (tuple_hashes ^ kmer_hashes) * arrays.ODD_MULTIPLIER
    return (tuple_hashes >> 64 - 4 * TUPLE_DIGITS).astype(">u2").tobytes().hex()

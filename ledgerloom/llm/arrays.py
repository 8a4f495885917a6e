"""NumPy and Arrow helpers for vectorized processing of a block of texts as one byte array."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = (
    1 << 18
)  # small enough for a block's intermediate arrays to fit in the CPU cache
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def block_udf(
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to blocks of rows, sized by the first column."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[row_slice] for column in columns)).cast(result_type)
            for row_slice in iter_block_slices(columns[0], block_bytes)
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(result_type))


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``block_bytes`` bytes or list elements. Rows are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(texts.type) else pc.binary_length
    )
    return blocks(length_func(texts).fill_null(0).to_numpy() + 64, block_bytes)


def blocks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, without the last element, is below ``limit``."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    block_starts = np.flatnonzero(flag_run_starts(prefix_sums // limit)).tolist()
    return (slice(start, end) for start, end in pairwise([*block_starts, len(weights)]))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(texts) + 1`` offsets, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in values]


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the list offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[flag_run_starts(sorted_values)]


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true ``flags``, split at ``offsets``."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mixer for 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + ODD_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty ``data[start:end]``."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    n_tail_words = (lengths[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, n_tail_words)
    byte_offsets = 8 * concat_ranges(1, n_tail_words)
    tail_words = (
        windows[starts[slice_indices] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[slice_indices] - byte_offsets, 8)]
    )
    np.add.at(hashes, slice_indices, mix64(tail_words ^ mix64(byte_offsets)))
    return mix64(hashes)

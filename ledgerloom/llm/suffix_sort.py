"""Bounded-depth suffix sorting using bucket-pointer refinement.

Suffixes are first bucketed by their leading eight bytes, and each position points to its bucket. A
bucket whose suffixes share a d-byte prefix is refined by sorting on the pointers at offset d.
Pointers are updated as soon as a bucket is split, so later buckets already sort on the refined
order (Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction",
2007).
"""

import numpy as np

from ledgerloom.llm import arrays

_SUFFIXES_PER_UPDATE = 1 << 15


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``text``, sorted on at least the first ``depth`` bytes."""
    size = len(text)
    prefixes = arrays.sliding_uint64(text).byteswap()
    order = np.argsort(prefixes)
    is_bucket_start = arrays.flag_run_starts(prefixes[order])
    # Sentinel pointers past the end of the text sort before all others, shorter suffixes first.
    pointers = np.concatenate([np.zeros(size, np.int64), np.arange(depth, 0, -1) - 1])
    pointers[order] = depth + np.maximum.accumulate(is_bucket_start * np.arange(size))

    sorted_depth = 8
    while sorted_depth < depth:
        starts = np.flatnonzero(is_bucket_start)
        sizes = np.diff(starts, append=size)
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
        for block in arrays.blocks(sizes, _SUFFIXES_PER_UPDATE):
            ranks = arrays.concat_ranges(starts[block], sizes[block])
            suffixes = order[ranks]
            keys = (
                pointers[suffixes] * (size + depth) + pointers[suffixes + sorted_depth]
            )
            key_order = np.argsort(keys)
            order[ranks] = suffixes = suffixes[key_order]
            is_bucket_start[ranks] = splits = arrays.flag_run_starts(keys[key_order])
            pointers[suffixes] = depth + np.maximum.accumulate(splits * ranks)
        sorted_depth *= 2
    return order


def assign_window_ids(text: np.ndarray, mask: np.ndarray, length: int) -> np.ndarray:
    """Return an id per position, shared by positions in ``mask`` with equal ``length``-byte windows.

    Equal windows are adjacent in the suffix array, so only neighbouring entries are compared.
    """
    order = sort_suffixes(text, length)
    order = order[mask[order]]
    chunks = arrays.sliding_uint64(text)
    duplicates = np.arange(1, len(order))
    for offset in range(0, length, 8):
        differences = (
            chunks[order[duplicates] + offset] ^ chunks[order[duplicates - 1] + offset]
        )
        duplicates = duplicates[
            differences & arrays.LOW_BYTE_MASKS[min(8, length - offset)] == 0
        ]
    is_new = np.ones(len(order), np.int32)
    is_new[duplicates] = 0
    window_ids = np.zeros(len(text), np.int32)
    window_ids[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return window_ids

"""Bin packing on a histogram of sizes: Martello-Toth reduction, then best fit decreasing.

Items of the same size are interchangeable, so the running time depends on the bin capacity rather
than the number of items. Both steps fill many identical bins at once.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """``count`` identical bins, each holding the ``(size, quantity)`` pairs in ``contents``."""

    count: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack all items of a size-to-count histogram into bins of the given capacity."""
    if any(not 1 <= size <= capacity for size in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    size_counts = np.zeros(capacity + 1, np.int64)
    size_counts[list(histogram)] = list(histogram.values())
    return fix_dominant_bins(size_counts) + best_fit_decreasing(size_counts)


def fix_dominant_bins(size_counts: np.ndarray) -> list[BinGroup]:
    """Fix provably optimal bins of up to three items, removing them from ``size_counts`` in place.

    Set A dominates set B if B can be partitioned so that each subset is no larger than a distinct
    item of A. A set that dominates every other feasible set containing one of its items is part of
    some optimal packing (Martello and Toth, "Lower bounds and reduction procedures for the bin
    packing problem", 1990). Removing items preserves dominance, so a set is fixed repeatedly until
    its items run out. Passes repeat because the reduced instance can have new dominant sets.
    """
    fixed_bins: list[BinGroup] = []
    prev_n_fixed = -1
    while prev_n_fixed < len(fixed_bins):
        prev_n_fixed = len(fixed_bins)
        for size in np.flatnonzero(size_counts)[::-1].tolist():
            while (
                size_counts[size]
                and (other_items := _find_dominant_items(size_counts, size)) is not None
            ):
                contents = tuple(Counter([size, *other_items]).items())
                n_bins = int(
                    min(size_counts[item] // quantity for item, quantity in contents)
                )
                for item, quantity in contents:
                    size_counts[item] -= n_bins * quantity
                fixed_bins.append(BinGroup(n_bins, contents))
    return fixed_bins


def _find_dominant_items(size_counts: np.ndarray, size: int) -> list[int] | None:
    """Return the rest of a dominant set for an item of ``size``, or None if none can be proven."""
    residual = len(size_counts) - 1 - size
    candidate_counts = size_counts[: residual + 1].copy()
    candidate_counts[size : size + 1] -= 1
    sizes = np.flatnonzero(candidate_counts)
    if not len(sizes):
        return []
    # Four items per size are enough for every check below.
    items = np.repeat(sizes, np.minimum(candidate_counts[sizes], 4))
    largest = int(items[-1])
    if largest == residual or len(items) < 2 or items[:2].sum() > residual:
        return [largest]
    if len(items) >= 3 and items[:3].sum() <= residual:
        return None

    # At most two more items fit. Pair each item with the largest preceding item that fits with it.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, residual - items, "right"), np.arange(len(items))
        )
        - 1
    )
    max_pair_size = (items + items[pair_indices])[pair_indices >= 0].max()
    if largest >= max_pair_size:
        return [largest]
    pair_index = pair_indices[-1]
    items_between = items[pair_index + 1 : -1]
    if pair_index >= 0 and (
        len(items_between) < 2 or items_between[:2].sum() > residual
    ):
        return [largest, int(items[pair_index])]
    return None


def best_fit_decreasing(size_counts: np.ndarray) -> list[BinGroup]:
    """Place each item, largest first, in the feasible bin with the least residual capacity."""
    capacity = len(size_counts) - 1
    groups_by_residual: dict[int, list[BinGroup]] = defaultdict(list)
    residuals: list[int] = []

    def add_group(residual: int, group: BinGroup) -> None:
        if group.count:
            if not groups_by_residual[residual]:
                insort(residuals, residual)
            groups_by_residual[residual].append(group)

    add_group(capacity, BinGroup(int(size_counts.sum()), ()))
    for size in np.flatnonzero(size_counts)[::-1].tolist():
        n_remaining = int(size_counts[size])
        while n_remaining:
            index = bisect_left(residuals, size)
            residual = residuals[index]
            n_bins, contents = groups_by_residual[residual].pop()
            if not groups_by_residual[residual]:
                del residuals[index]
            # A bin that receives an item stays the best fit, so add as many items as it can hold.
            items_per_bin = min(residual // size, n_remaining)
            n_filled = min(n_bins, n_remaining // items_per_bin)
            add_group(residual, BinGroup(n_bins - n_filled, contents))
            add_group(
                residual - items_per_bin * size,
                BinGroup(n_filled, (*contents, (size, items_per_bin))),
            )
            n_remaining -= n_filled * items_per_bin
    return [
        group
        for residual in residuals
        for group in groups_by_residual[residual]
        if group.contents
    ]

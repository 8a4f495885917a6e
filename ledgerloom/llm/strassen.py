"""Exact inner products between two tiles of integer vectors, using Strassen's algorithm (1969).

Each recursion level halves the rows, columns and vector width, and needs seven block products
instead of eight. Only addition, subtraction and multiplication are used, all of which are exact
modulo 2**64 in int64. Intermediate overflow is therefore safe as long as the result fits.
"""

import numpy as np

_LEAF_WIDTH = (
    16  # Below this width, the extra additions cost more than the saved multiplication
)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 tiles of any shape, zero-padding missing components."""
    width = max(left.shape[1], right.shape[1], 1)
    levels = max(1, ((width - 1) // _LEAF_WIDTH).bit_length())
    alignment = 1 << levels

    def pad_tile(tile: np.ndarray) -> np.ndarray:
        return np.pad(
            tile,
            (
                (0, -len(tile) % alignment),
                (0, width + -width % alignment - tile.shape[1]),
            ),
        )

    return _multiply(pad_tile(left), pad_tile(right), levels)[: len(left), : len(right)]


def _multiply(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if levels == 0:
        return left @ right.T
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(
        right
    )  # ``right`` is transposed, so b12 and b21 swap
    factors = (
        (a11 + a22, b11 + b22),
        (a21 + a22, b11),
        (a11, b12 - b22),
        (a22, b21 - b11),
        (a11 + a12, b22),
        (a21 - a11, b11 + b12),
        (a12 - a22, b21 + b22),
    )
    m1, m2, m3, m4, m5, m6, m7 = (_multiply(a, b, levels - 1) for a, b in factors)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(tile: np.ndarray) -> tuple[np.ndarray, ...]:
    row = tile.shape[0] // 2
    column = tile.shape[1] // 2
    return (
        tile[:row, :column],
        tile[:row, column:],
        tile[row:, :column],
        tile[row:, column:],
    )

"""Positions of points along a Hilbert curve, vectorised over many points."""

from __future__ import annotations

import numpy as np


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Curve position of each row of ``points``, whole numbers below ``2**bits``; columns times bits is at most 63."""
    return _joined(_turned(points, bits), range(bits))


def hilbert_index_parts(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Curve position as two numbers, the coarse one first; columns times bits is at most 126 and ``bits`` is even."""
    axes = _turned(points, bits)
    return _joined(axes, range(bits // 2, bits)), _joined(axes, range(bits // 2))


def _turned(points: np.ndarray, bits: int) -> np.ndarray:
    """The points' axes with every cell turned the way the curve walks through it.

    Works from the highest bit down: each level takes its cell's corner out of
    the lower bits (a reflection or an exchange of axes), after which the cell
    is walked like the whole cube; a Gray decoding then orders the corners.
    """
    axes = np.array(points, np.uint64).T.copy()
    dims = len(axes)
    level = 1 << (bits - 1)
    while level > 1:
        low, bit = np.uint64(level - 1), np.uint64(level)
        for i in range(dims):
            here = (axes[i] & bit) != 0
            swap = np.where(here, np.uint64(0), (axes[0] ^ axes[i]) & low)
            axes[0] ^= np.where(here, low, swap)
            axes[i] ^= swap
        level >>= 1
    for i in range(1, dims):
        axes[i] ^= axes[i - 1]
    flip, level = np.zeros_like(axes[0]), 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((axes[-1] & np.uint64(level)) != 0, np.uint64(level - 1), np.uint64(0))
        level >>= 1
    return axes ^ flip


def _joined(axes: np.ndarray, bits: range) -> np.ndarray:
    """One number of the given bits of all axes, the highest bits first."""
    out = np.zeros_like(axes[0])
    for b in reversed(bits):
        for axis in axes:
            out = (out << np.uint64(1)) | ((axis >> np.uint64(b)) & np.uint64(1))
    return out

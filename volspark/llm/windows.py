"""Hashes of all windows of consecutive words in many texts at once."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash of each number."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` word hashes from each position on, for as many as fit.

    Hashes of shorter windows are joined to longer ones, so the work grows with the
    logarithm of ``size``.
    """
    whole, covered, power, length = None, 0, words, 1
    while True:
        if size & length:
            if whole is None:
                whole = power
            else:
                fit = len(power) - covered
                whole = mixed(whole[:max(fit, 0)] * ODD + power[covered:])
            covered += length
        if covered == size:
            return whole[:max(len(words) - size + 1, 0)]
        power = mixed(power[:max(len(power) - length, 0)] * ODD + power[length:])
        length *= 2


def inside(offsets: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` words that lie within one text, whose words begin at ``offsets``."""
    sizes = np.diff(offsets)
    starts = np.arange(offsets[-1])
    return starts[starts + size <= np.repeat(offsets[1:], sizes)]

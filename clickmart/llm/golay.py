"""The binary Golay code: 4096 anchors of 23 bits, no point further than 3 bits from one."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS, CHECK_BITS, RADIUS = 23, 11, 3
GENERATOR = 0b101011100011


@lru_cache(maxsize=1)
def remainders() -> np.ndarray:
    """What is left of each 12-bit value, shifted above the check bits, after division by the generator."""
    values = np.arange(1 << (BITS - CHECK_BITS), dtype=np.int64) << CHECK_BITS
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        values ^= np.where(values >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return values


def syndromes(points: np.ndarray) -> np.ndarray:
    return remainders()[points >> CHECK_BITS] ^ (points & ((1 << CHECK_BITS) - 1))


@lru_cache(maxsize=4)
def error_patterns(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of up to `distance` bits, by syndrome and then weight, and where each syndrome's start."""
    patterns = np.array(
        [sum(1 << b for b in bits) for weight in range(distance + 1) for bits in combinations(range(BITS), weight)],
        dtype=np.int64,
    )
    found = syndromes(patterns)
    order = np.argsort(found, kind="stable")
    return patterns[order], np.searchsorted(found[order], np.arange((1 << CHECK_BITS) + 1))


def anchors_within(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors within `distance` of each point: the point's index, the anchor's number, the bits between them."""
    patterns, starts = error_patterns(distance)
    found = syndromes(points)
    counts = starts[found + 1] - starts[found]
    index = np.repeat(np.arange(len(points)), counts)
    within = np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)
    errors = patterns[np.repeat(starts[found], counts) + within]
    return index, (points[index] ^ errors) >> CHECK_BITS, np.bitwise_count(errors).astype(np.int64)

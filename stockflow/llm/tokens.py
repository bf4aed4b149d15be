"""Words of many texts at once: positions and 64-bit hashes, in numpy.

A text is a run of UTF-8 bytes; a table gives each byte value a class, and a
word is a longest run of bytes of one class other than 0. Word hashes come
from prefix sums of ``value[byte] * BASE ** position``, so the cost is a few
array passes whatever the number of words.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
# The inverse of BASE modulo 2**64.
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept between calls."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20) + 1, base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 1 << 21:
            _powers[int(base)] = known
    return known[:n]


def byte_values(lower: bool = True, seed: int = 7) -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z if ``lower``."""
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_runs(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the place of each text's first word.

    The last array has one entry more than there are texts, so that text i has
    the words ``first[i]:first[i + 1]``.
    """
    kind = classes[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    words = kind[starts] != 0 if len(data) else np.zeros(0, bool)
    starts, ends = starts[words], ends[words]
    return starts, ends, np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every pair; equal bytes hash alike."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])


def rolling(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` items from each place on; the last ``n - 1`` places are left out."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * BASE + words[i : i + len(out)]
    return mix(out)

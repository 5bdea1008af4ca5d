"""Numpy kernels over UTF-8 text: words, hashes of byte and word runs, and anchors.

A *run hash* is a polynomial in an odd base modulo 2**64, taken from prefix sums, so the
hash of any run costs the same whatever its length. Hashes depend on content only: equal
runs have equal hashes in every document, task and run.

An *anchor* is the run of smallest hash inside a window. Two equal windows choose the same
anchor, so grouping by anchor brings equal windows together while only about two runs per
window length are ever shuffled.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit hashes, so that any part of them is evenly spread."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class RunHasher:
    """Hashes of runs ``values[start:end]`` of one array of symbols."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
        self._inverse = _powers(_INVERSE, len(values) + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def fixed(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` symbols that begins at each position."""
        n = max(0, len(self._sums) - length)
        return scramble((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word: the longest runs without ASCII white space."""
    edge = np.diff(np.concatenate(([True], _SPACE[data], [True])).astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of each word."""
    starts, ends = word_spans(data)
    return RunHasher(byte_values(data)).runs(starts, ends), starts, ends


def window_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest key of each ``width`` neighbours, by doubling."""
    span, out = 1, keys
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def anchors(values: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the windows of one text.

    Returns, for each stretch of neighbouring windows with one anchor, the hash of the anchor's
    ``length`` symbols and the first and the last window. A stretch ends after as many windows as
    can share one place of an anchor, so a text that repeats itself has several. Last come the
    anchor hashes at all their places.
    """
    none = np.zeros(0, np.uint64)
    if len(values) < window:
        return none, none.astype(np.int64), none.astype(np.int64), none
    width, hashes = window - length + 1, RunHasher(values).fixed(length)
    least = window_minimum(hashes, width)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    sizes = np.diff(np.append(first, len(least)))
    parts = -(-sizes // width)
    if parts.max() > 1:
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + step * width
    last = np.append(first[1:], len(least)) - 1
    # A run is an anchor somewhere if the largest minimum of the windows around it is its own hash.
    pad = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
    around = ~window_minimum(np.concatenate((pad, ~least, pad)), width)
    return least[first], first, last, hashes[around == hashes]

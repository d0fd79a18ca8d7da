"""Rolling hashes over numpy arrays, shared by the operators that compare passages of text.

A sequence ``v`` gets the prefix sums ``H[i] = sum(v[j] * B**j for j < i)`` in unsigned
64-bit arithmetic.  The hash of any window is then a difference of two prefix sums times
an inverse power of ``B``, so equal windows have equal hashes wherever they start.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_WORD = (1 << 64) - 1
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 0 .. size - 1."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.ones(size, np.uint64)
        done = 1
        while done < size:
            step = np.uint64(pow(base, done, 1 << 64))
            powers[done : 2 * done] = powers[: min(done, size - done)] * step
            done *= 2
        out.append(powers)
    return out[0], out[1]


def _sized(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, int(n).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed scrambled 64-bit value for each byte."""
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums (one longer than the values) from which ``spans`` takes window hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _sized(len(values))[0][: len(values)], out=sums[1:])
    return sums


def spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the windows ``starts[i]:ends[i]``."""
    return mixed((sums[ends] - sums[starts]) * _sized(len(sums))[1][starts])


def windows(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of one width, by start."""
    n = max(0, len(sums) - width)
    return mixed((sums[width : width + n] - sums[:n]) * _sized(len(sums))[1][:n])


def word_hashes(text: np.ndarray, bounds: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of concatenated UTF-8 texts.

    ``bounds`` holds the texts' byte offsets, one more than there are texts.  Words are runs
    of bytes other than ASCII white space; ``lower`` folds A-Z first.  Returns each word's
    hash, first byte and end byte, and the index of each text's first word (one more than
    there are texts).
    """
    blank = np.zeros(256, bool)
    blank[list(WHITE_SPACE)] = True
    inside = np.zeros(len(text) + 1, bool)
    inside[:-1] = ~blank[text]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    first = bounds[:-1][bounds[:-1] < len(text)]
    opens[first] = inside[first]  # a text's first word does not continue the last text's
    closes = inside[:-1] & ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    closes[last] = inside[last]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = byte_values()
    if lower:
        values = values.copy()
        values[65:91] = values[97:123]
    hashes = spans(prefix_sums(values[text]), begin, end)
    return hashes, begin, end, np.searchsorted(begin, bounds)

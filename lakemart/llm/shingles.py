"""Sets of word shingles as 64-bit hashes, computed for many texts at once.

Words are runs without ASCII white space, with A-Z lower-cased. A text's set
holds the hashes of its distinct runs of ``size`` words; a text with fewer
words has one shingle, its whole word sequence, and one without words none.
"""

from __future__ import annotations

import functools

import numpy as np

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
WORD_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@functools.lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the powers 0 to 2**bits - 1, modulo 2**64."""
    powers = np.ones(1, np.uint64)
    for i in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << i, 1 << 64))])
    return powers


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    joined = np.frombuffer(b"\n".join([b"", *data, b""]), np.uint8)
    starts = np.cumsum([1, *[len(d) + 1 for d in data]])
    space = IS_SPACE[joined]
    word_start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    word_end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    bits = int(len(joined)).bit_length()
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[joined] * _powers(BASE, bits)[: len(joined)], out=sums[1:])
    # The same bytes hash alike wherever the word stands: divide by the power of its start.
    words = _mixed((sums[word_end] - sums[word_start]) * _powers(pow(BASE, -1, 1 << 64), bits)[word_start])
    bounds = np.searchsorted(word_start, starts)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs += words[i : i + len(runs)] * WORD_FACTORS[i]
    runs = _mixed(runs)
    sets = []
    for first, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - first >= size:
            sets.append(np.unique(runs[first : end - size + 1]))
        else:
            short = words[first:end] * WORD_FACTORS[: end - first]
            sets.append(_mixed(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - first))[: end - first])
    return sets


def intersection(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if not len(a) or not len(b):
        return 0
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    return int((a[at] == b).sum())

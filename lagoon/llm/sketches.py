"""Word shingles and SetSketch registers of texts.

A register holds the minimum of an exponentially distributed hash over a set,
truncated to a power of ``BASE``. Registers of two sets merge by maximum, and
agree with a probability close to the sets' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 1.001
RATE = 20.0
TOP = 2**16 - 1


class _WordHashes(dict):
    """64-bit hashes of the words met so far in this process, emptied when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """The ASCII-white-space-separated words of a text, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, in their order."""
    found = words(text)
    return np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``size`` words.

    A text with fewer words is one run; a text without words has none.
    """
    return run_hashes(word_hashes(text), size)


def run_hashes(each: np.ndarray, size: int) -> np.ndarray:
    """The same from the hashes of the words."""
    if not len(each):
        return each
    runs = max(1, len(each) - size + 1)
    out = np.full(runs, min(size, len(each)), np.uint64)
    for i in range(min(size, len(each))):
        out = (out ^ each[i : i + runs]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def multipliers(registers: int) -> np.ndarray:
    """One odd 32-bit multiplier per register, the same in every process."""
    return np.random.default_rng(7).integers(0, 2**31, registers, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def registers(hashed: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """SetSketch registers (16 bits each) of a set given by its 64-bit hashes."""
    low = np.full(len(factors), 2**32 - 1, np.uint32)
    short = (hashed >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):  # bounds the working matrix for very long texts
        np.minimum(low, (short[at : at + 1024, None] * factors).min(axis=0), out=low)
    if not len(short):
        return np.zeros(len(factors), np.uint16)
    exponential = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def _share(x: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds the other, for a signed difference of weights."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets.

    ``a`` and ``b`` hold one row of registers per pair. The likelihood of the
    numbers of registers that are larger, smaller and equal is evaluated on a
    grid of similarities, given both set sizes.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    same = a.shape[1] - more - less
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    up, down = _share(u - v * grid), _share(v - u * grid)
    tiny = 1e-12
    score = more * np.log(up + tiny) + less * np.log(down + tiny) + same * np.log(np.maximum(1 - up - down, tiny))
    return grid[np.arange(len(a)), score.argmax(axis=1)]

"""Word-shingle hashes of many texts at once.

Words are runs of bytes other than ASCII white space; a shingle is so many
words in a row, and a text with fewer words is one shingle as a whole. Hashes
have 64 bits and are the same in every process.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate(([1], np.cumprod(np.full(2 * n, 0x9E3779B97F4A7C15, np.uint64)))).astype(np.uint64)
    return _powers


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of its first word (one more at the end)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    first = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))).astype(np.int64)
    inside = np.concatenate(([False], ~_SPACE[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    letters = data[inside[1:]]
    place = np.arange(len(letters)) - np.repeat(offsets, lengths)
    words = np.add.reduceat(_BYTE[letters] * _power_table(int(lengths.max()))[place], offsets)
    return mix(words), np.searchsorted(starts, first)


def shingle_hashes(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text by text, and where each text's begin (one more at the end)."""
    each, first = word_hashes(texts)
    counts = np.diff(first)
    n = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(n)))
    start = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first[:-1], n)
    length = np.repeat(np.minimum(counts, words), n)
    total = length.astype(np.uint64)
    padded = np.concatenate((each, np.zeros(words, np.uint64)))
    for i in range(words):
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(length > i, padded[start + i], np.uint64(0))
    return mix(total), bounds

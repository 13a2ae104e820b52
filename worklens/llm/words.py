"""Words of a text and 64-bit keys of word sequences.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return: what ``bytes.split()`` cuts.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words as UTF-8; ``lower`` changes A-Z only. No text has no words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(keys: np.ndarray) -> np.ndarray:
    """``keys`` with every bit spread over the whole word."""
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    return keys ^ (keys >> np.uint64(29))


def window_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` consecutive words, by its first word's place."""
    count = len(keys) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = keys[:count].copy()
    for k in range(1, size):
        out *= _STEP
        out += keys[k : k + count]
    return mixed(out)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``size`` words that begins at one of ``starts``."""
    edges = np.zeros(total + 1, np.int32)
    edges[starts] += 1
    ends = np.zeros(total + 1, np.int32)
    ends[starts + size] += 1
    return np.cumsum(edges - ends)[:total] > 0

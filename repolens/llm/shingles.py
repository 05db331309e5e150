"""Word shingles of a text as 64-bit hashes, and MinHash signatures over them.

Words are runs of characters other than the space and U+0009 to U+000D, with
A-Z lower-cased. A text's set holds the hashes of its distinct runs of
``width`` words; a shorter text has one member, its whole word sequence, and a
text without words (or a null) has an empty set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word, in order."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    words = word_hashes(text)
    span = min(width, len(words))
    if not span:
        return words
    count = len(words) - span + 1
    mixed = np.full(count, np.uint64(span))
    for i in range(span):
        mixed = _mixed(mixed * MIX + words[i : i + count])
    mixed.sort()
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]


def coefficients(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``size`` hash functions."""
    draw = np.random.default_rng(seed)
    odd = draw.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return odd, draw.integers(0, 1 << 32, size, dtype=np.uint32)


def signature(members: np.ndarray, odd: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """The least hash of the set under each function, as 32-bit integers.

    Works through the set in slices, so that memory does not follow its size.
    """
    folded = (members >> np.uint64(32)).astype(np.uint32) ^ members.astype(np.uint32)
    least = np.full(len(odd), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(folded), 2048):
        hashed = folded[None, at : at + 2048] * odd[:, None] + offset[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def same_share(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared, len(both) - shared

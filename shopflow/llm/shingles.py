"""Hashed word n-grams of a text, as numpy arrays."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from shopflow.llm.words import WORD

#: Words per n-gram.
SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_find_words = re.compile(WORD).findall


class WordHashes(dict):
    """64-bit hash of each word, remembered for the most recent words."""

    LIMIT = 500_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def mix(values: np.ndarray, more: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    mixed = (values * _MIX) ^ more
    return mixed ^ (mixed >> _SHIFT)


def shingle_set(text: str | None, known: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text.

    A text with fewer words than an n-gram has one, of all its words; a text
    without words has none.
    """
    words = _find_words(text or "")
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    grams = hashes[: len(words) - size + 1] + np.uint64(size)
    for k in range(1, size):
        grams = mix(grams, hashes[k : len(words) - size + 1 + k])
    return np.unique(grams)

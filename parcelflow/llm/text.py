"""Vectorised text helpers shared by the corpus operators.

They run inside Spark tasks on one document at a time and keep only bounded
state between documents.
"""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
# Words remembered per Python worker before the table starts afresh.
REMEMBERED_WORDS = 300_000


class WordHashes(dict):
    """64-bit hash of each word, remembered for words seen recently."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in text order.

    A polynomial over the word hashes, rolled over the text, followed by a
    bit mixer. A text shorter than ``size`` words is one run; no words, none.
    """
    if not len(words):
        return words
    size_here = min(size, len(words))
    count = len(words) - size_here + 1
    value = np.full(count, size_here, np.uint64)
    for k in range(size_here):
        value = value * MIX + words[k:k + count]
    value ^= value >> np.uint64(31)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))

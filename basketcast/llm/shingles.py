"""Words and word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

TABLE_WORDS = 250_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class WordHashes(dict):
    """Word to a 64-bit hash; words are split at ASCII white space with A-Z lower-cased."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= TABLE_WORDS:
                self.clear()
            self[word] = value
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = text.encode("utf-8", "surrogatepass").translate(LOWER).split() if text else []
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, in order; none if there are fewer."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for at in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[at : at + count]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles, sorted; fewer words than ``size`` make one shingle, no words none."""
    return np.unique(rolling(words, min(size, len(words)))) if len(words) else words

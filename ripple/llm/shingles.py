"""Sets of word shingles: runs of consecutive words, each as a 64-bit hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ripple.llm.words import WHITE_SPACE, Alphabet, mix, read_words

ALPHABET = Alphabet(WHITE_SPACE, lower=True)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in order, and the border of each set.

    A text with fewer words than ``length`` has its whole word sequence as only shingle.
    """
    words = read_words(texts, ALPHABET)
    sizes = np.diff(words.first)
    fits = np.arange(len(words)) + length <= words.text_end()
    hashes = words.runs(length)
    for n in range(1, length):
        short = words.first[:-1][sizes == n]
        if len(short):
            hashes[short] = words.runs(n)[short]
            fits[short] = True
    text, hashes = words.text_of()[fits], hashes[fits]
    borders = np.searchsorted(text, np.arange(len(sizes) + 1))
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        hashes[a:b].sort()
    distinct = np.ones(len(hashes), dtype=bool)
    distinct[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[distinct], np.searchsorted(text[distinct], np.arange(len(sizes) + 1))


def _sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values)])
    return total[borders[1:]] - total[borders[:-1]]


def set_names(hashes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit name for each set, as two signed halves."""
    halves = (mix(hashes), mix(hashes * np.uint64(3) + np.uint64(1)))
    return tuple(mix(_sums(half, borders)).view(np.int64) for half in halves)


def overlap_needed(size, other, percent: int):
    """The overlap that ``100 * intersection >= percent * union`` asks for."""
    return -(-percent * (size + other) // (100 + percent))

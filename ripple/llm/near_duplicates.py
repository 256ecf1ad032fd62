"""Find near duplicates by MinHash.

Each set of word shingles is described by its minima under many universal hash functions.
Two sets agree in a minimum with a probability equal to their similarity.  Sets that agree
in all minima of a band meet in a block.  There their whole signatures are compared, and
those close enough are confirmed on the full sets.  Groups are connected components.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.blocks import group_documents, link_by_keys
from ripple.llm.shingles import overlap_needed, set_names, shingle_sets
from ripple.llm.words import mix

# Two sets with a similarity of 0.8 share no band once in 120,000 pairs, and two with a
# similarity of 0.5 share one in five.
BANDS, ROWS = 64, 8
# Shingles hashed at once, so that the table of their hashes stays in the cache.
CHUNK = 256

_numbers = np.random.default_rng(2015)
FACTORS = _numbers.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
SHIFTS = _numbers.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
BAND_SALTS = _numbers.integers(0, 1 << 63, BANDS, dtype=np.uint64)
ROW_FACTORS = _numbers.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def signatures(hashes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The minima of each set under every hash function; empty sets have the largest value."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.full((len(borders) - 1, len(FACTORS)), 0xFFFFFFFF, dtype=np.uint32)
    filled = np.flatnonzero(np.diff(borders))
    begin = borders[:-1][filled]
    table = np.empty((CHUNK, len(FACTORS)), dtype=np.uint32)
    for a in range(0, len(short), CHUNK):
        values = table[:min(CHUNK, len(short) - a)]
        np.multiply(short[a:a + CHUNK, None], FACTORS, out=values)
        values += SHIFTS
        first = np.searchsorted(begin, a, side="right") - 1
        last = np.searchsorted(begin, a + len(values))
        least = np.minimum.reduceat(values, np.maximum(begin[first:last] - a, 0), axis=0)
        rows = filled[first:last]
        minima[rows] = np.minimum(minima[rows], least)
    return minima


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set and band."""
    bands = minima.reshape(len(minima), BANDS, ROWS)
    total = np.broadcast_to(BAND_SALTS, bands.shape[:2]).copy()
    for row, factor in enumerate(ROW_FACTORS):
        total += mix(bands[:, :, row].astype(np.uint64) + np.uint64(row)) * factor
    return mix(total)


class SignatureIndex:
    """Finds similar sets by their signatures and confirms them on the full sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.minima = signatures(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
        # Six standard deviations below the share of equal minima that similar sets have.
        share = percent / 100
        self.least = (share - 6 * sqrt(share * (1 - share) / len(FACTORS))) * len(FACTORS)
        self.alive = np.arange(len(sets))
        self.rest = self.minima
        self.left = len(sets)

    def remove(self, rows: list[int]) -> None:
        stays = ~np.isin(self.alive, rows)
        self.alive, self.rest = self.alive[stays], self.rest[stays]
        self.left = len(self.alive)

    def similar(self, row: int) -> list[int]:
        agree = np.count_nonzero(self.rest == self.minima[row], axis=1)
        return [other for other in self.alive[agree >= self.least].tolist() if self._confirmed(row, other)]

    def _confirmed(self, row: int, other: int) -> bool:
        one, two = self.sets[row], self.sets[other]
        at = np.minimum(np.searchsorted(two, one), len(two) - 1)
        return np.count_nonzero(two[at] == one) >= overlap_needed(len(one), len(two), self.percent)


def find_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, **limits: int) -> DataFrame:
    """Group documents that nearly repeat each other, directly or through others.

    Two documents link when their sets of ``length``-word shingles satisfy
    ``100 * intersection >= percent * union``.  Words are what white space separates, with
    A-Z lower-cased; a text with fewer words is one shingle.  A pair may be missed,
    at a similarity of 0.8 once in 120,000 pairs; a lower ``percent`` needs more bands.

    Reads ``doc_id`` and ``text`` only.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``, true
    for the document that stands for its group.  A null or wordless text has no shingles and
    is linked with nothing.  A row without ``doc_id`` has no component, links nothing and is
    kept.  Rows that share a ``doc_id`` are taken for copies of one row.
    """
    def keys_of(batch):
        hashes, borders = shingle_sets(batch.column("text"), length)
        filled = np.flatnonzero(np.diff(borders))
        name, chosen = np.unique(set_names(hashes, borders)[0][filled], return_index=True)
        keys = band_keys(signatures(hashes, borders)[filled[chosen]])
        return keys.ravel(), np.repeat(name, BANDS)

    grouped = group_documents(docs, length, lambda texts: link_by_keys(texts.select("text"), keys_of),
                              lambda sets: SignatureIndex(sets, percent), **limits)
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

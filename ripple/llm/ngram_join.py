"""Link documents whose sets of word shingles have a high Jaccard similarity.

Documents that share one of their rarest shingles form blocks, outside of which no document
has a similar one.  Within a block each set searches an inverted index for the sets that
occur in enough of its lists (T-occurrence search).  As in DivideSkip (Li, Lu and Lu, 2008),
the short lists are merged, by counting, and the long ones are probed by bisection.
"""

from __future__ import annotations

from math import log2

import numpy as np
from pyspark.sql import DataFrame

from ripple.llm.blocks import TASK_SETS, TASK_SHINGLES, group_documents
from ripple.llm.rare_shingles import link_by_rare_shingles
from ripple.llm.shingles import overlap_needed

# Weight of a merge step against a probe, as the method's authors tuned it.
MU = 0.01


class InvertedIndex:
    """For each shingle the sets that hold it; sets are forgotten once they are linked."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.lengths = np.array([len(s) for s in sets])
        self.alive = np.ones(len(sets), dtype=bool)
        self._build()

    def _build(self) -> None:
        rows = np.flatnonzero(self.alive)
        self.built = self.left = len(rows)
        shingles = np.concatenate([self.sets[i] for i in rows] or [np.zeros(0, dtype=np.uint64)])
        order = np.argsort(shingles, kind="stable")
        self.owner = np.repeat(rows, self.lengths[rows])[order]
        shingles = shingles[order]
        self.first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)])
        self.keys = shingles[self.first]
        self.size = np.diff(self.first, append=len(shingles))

    def remove(self, rows: list[int]) -> None:
        self.left -= int(self.alive[rows].sum())
        self.alive[rows] = False
        if self.left < self.built // 2:
            self._build()

    def similar(self, row: int) -> list[int]:
        """Sets still in the index that are similar to the one in ``row``."""
        query = self.sets[row]
        least = -(-self.percent * len(query) // 100)  # overlap with the smallest set that can be similar
        if not self.left or not len(query):
            return []
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        at = at[self.keys[at] == query]
        if len(at) < least:
            return []
        at = at[np.argsort(self.size[at], kind="stable")]
        lists = [self.owner[a:a + n] for a, n in zip(self.first[at].tolist(), self.size[at].tolist(), strict=True)]
        long = min(least - 1, int(least / (MU * log2(len(lists[-1]) + 1) + 1)))
        short, long = lists[:len(lists) - long], lists[len(lists) - long:]
        count = np.bincount(np.concatenate(short))
        other = np.flatnonzero(count)
        count = count[other]
        needed = overlap_needed(len(query), self.lengths[other], self.percent)
        for left, probed in zip(range(len(long), 0, -1), long, strict=True):
            able = self.alive[other] & (count + left >= needed)
            other, count, needed = other[able], count[able], needed[able]
            if not len(other):
                return []
            place = np.minimum(np.searchsorted(probed, other), len(probed) - 1)
            count += probed[place] == other
        return other[self.alive[other] & (count >= needed)].tolist()


def link_similar_documents(docs: DataFrame, length: int = 5, percent: int = 80, task_shingles: int = TASK_SHINGLES,
                           task_sets: int = TASK_SETS) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents link when their sets of ``length``-word shingles satisfy
    ``100 * intersection >= percent * union``.  Words are what white space separates, with
    A-Z lower-cased; a text with fewer words is one shingle.  Reads ``doc_id`` and ``text``
    only.  Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` of the group.

    A null or wordless text has no shingles and is linked with nothing.  A row without
    ``doc_id`` has no component and links nothing.  Rows that share a ``doc_id`` are taken
    for copies of one row.
    """
    return group_documents(docs, length, lambda texts: link_by_rare_shingles(texts, length, percent),
                           lambda sets: InvertedIndex(sets, percent), task_shingles=task_shingles, task_sets=task_sets)

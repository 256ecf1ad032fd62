"""Find and remove benchmark passages in training documents.

Benchmark items are small next to the corpus, so hashes of all their word windows are
broadcast, and documents are scanned where they lie without a shuffle.  Windows whose hash
meets an item's are verified word by word.  A benchmark beyond ``BLOCK_BYTES`` is scanned
in blocks of about that size, so a task never holds more than one block's index.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.words import ASCII_NON_ALNUM, Alphabet, Words, read_words, slices

WINDOW = 13
BLOCK_BYTES = 8 << 20
ALPHABET = Alphabet(ASCII_NON_ALNUM, lower=True)
FOUND = "doc_id long, n_words long, hit_words array<int>, item_ids array<string>"


class BenchmarkIndex:
    """Hashes of a block's windows, by window length, and the words behind them."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        self.ids = np.array(ids, dtype=object)
        self.words = read_words(pa.array(texts, pa.string()), ALPHABET)
        sizes = np.diff(self.words.first)
        item, left = self.words.text_of(), self.words.text_end() - np.arange(len(self.words))
        # Items shorter than a window are one window of their own length.
        length = np.minimum(sizes[item], WINDOW)
        self.windows = {}
        for n in np.unique(length).tolist():
            at = np.flatnonzero((length == n) & (left >= n))
            hashes = self.words.runs(n)[at]
            order = np.argsort(hashes, kind="stable")
            sieve = np.zeros(1 << 22, dtype=bool)
            sieve[hashes & np.uint64(len(sieve) - 1)] = True
            self.windows[n] = hashes[order], at[order], item[at[order]], np.packbits(sieve)

    def scan(self, words: Words) -> tuple[np.ndarray, dict[int, set]]:
        """The words of a column covered by item windows, and the items met in each text."""
        change, items = np.zeros(len(words) + 1, dtype=np.int64), defaultdict(set)
        text, left = words.text_of(), words.text_end() - np.arange(len(words))
        for n, (known, at, item, sieve) in self.windows.items():
            hashes = words.runs(n)
            sieve = np.unpackbits(sieve).astype(bool)
            maybe = np.flatnonzero(sieve[hashes & np.uint64(len(sieve) - 1)] & (left >= n))
            low = np.searchsorted(known, hashes[maybe], "left")
            high = np.searchsorted(known, hashes[maybe], "right")
            for word, a, b in zip(maybe[high > low].tolist(), low[high > low].tolist(),
                                  high[high > low].tolist(), strict=True):
                passage = words.run_text(word, n)
                same = {int(item[k]) for k in range(a, b) if self.words.run_text(at[k], n) == passage}
                if same:
                    items[int(text[word])] |= same
                    change[word] += 1
                    change[word + n] -= 1
        return np.cumsum(change)[:-1] > 0, items


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the words of each document that lie in a window of some benchmark item.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters and digits, with
    A-Z lower-cased; a window is 13 consecutive words of an item, or all of a shorter item.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``hit_words`` (positions
    of covered words) and ``item_ids`` (as sorted strings).

    Null texts have no words.  An item without ``item_id`` covers words but isn't listed.
    With a benchmark of several blocks, rows that share a ``doc_id`` become one row.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    context = docs.sparkSession.sparkContext
    found = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.collect()
        index = context.broadcast(BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows]))
        scanned = docs.mapInArrow(_scanner(index), FOUND)
        found = scanned if found is None else found.unionByName(scanned)
    if blocks > 1:
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    return found


def _scanner(index):
    def scan(batches):
        for batch in slices(batches):
            words = read_words(batch.column("text"), ALPHABET)
            hit, items = index.value.scan(words)
            at = np.flatnonzero(hit)
            text = words.text_of()[at]
            borders = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            ids = [sorted({index.value.ids[i] for i in items.get(row, ())} - {None})
                   for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()),
                pa.ListArray.from_arrays(pa.array(borders), pa.array(at - words.first[text], pa.int32())),
                pa.array(ids, pa.list_(pa.string())),
            ], names=["doc_id", "n_words", "hit_words", "item_ids"])

    return scan


def is_contaminated(min_share: float = 0.05):
    """True for rows of :func:`find_benchmark_passages` with enough covered words."""
    hits = F.size("hit_words")
    return (hits > 0) & (hits >= F.lit(min_share).cast("decimal(9,6)") * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.05) -> DataFrame:
    """``docs`` without the documents of which benchmark items cover ``min_share`` or more."""
    found = find_benchmark_passages(docs, benchmark).where(is_contaminated(min_share))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and ``clean_text``: each text's words outside all benchmark windows.

    Words are lower-cased and joined by single spaces.
    """
    def cut(batches):
        for batch in slices(batches):
            words = read_words(batch.column("text"), ALPHABET)
            keep = np.ones(len(words), dtype=bool)
            for row, hits in enumerate(batch.column("hit_words").to_pylist()):
                keep[words.first[row] + np.array(hits or [], dtype=np.int64)] = False
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), words.joined(keep).cast(pa.string())],
                names=["doc_id", "clean_text"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = find_benchmark_passages(docs, benchmark).where(F.size("hit_words") > 0)
    return docs.join(found.select("doc_id", "hit_words"), "doc_id", "left").select(
        "doc_id", "text", "hit_words").mapInArrow(cut, "doc_id long, clean_text string")

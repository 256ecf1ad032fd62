"""Remove long passages that an earlier document holds too.

Two documents repeat a passage when they share a window of ``WINDOW`` words.  Comparing
every window of a corpus would shuffle several times its size, so recompression picks a
few anchors: each round names neighbouring symbols by their content, and equal passages
get equal symbols everywhere but at their edges.  Every window holds at least one border
of such symbols, and two equal windows choose the same one.  Anchors met in two documents
reveal repeats, and the hashes of the windows around them verify which words repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.packed import BLOCK, bucket_count, by_bucket, pack, take_ranges
from ripple.llm.tables import saved
from ripple.llm.words import WHITE_SPACE, Alphabet, Words, mix, read_words, slices

WINDOW = 13
ROUNDS = 2
# An anchor is named by the words from LEFT before a border to RIGHT after it.  Two rounds
# look at most two words back and one ahead, so a window's own words decide its borders.
LEFT, RIGHT = 3, 2
FLUSH_ANCHORS = 2_000_000

ANCHOR = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("first", "<u4"), ("shift", "u1"),
                   ("count", "u1"), ("known", "u1")])
_LAST = np.uint64((1 << 64) - 1)


def recompress(words: Words, rounds: int = ROUNDS) -> np.ndarray:
    """The words at which symbols begin after some rounds of recompression.

    A round gives each symbol a side by its name and merges each left symbol with a right
    one that follows it.  Names are hashes of content, so all tasks agree on them without
    a shared dictionary.  Equal neighbours are on the same side and never merge: a run
    keeps a border at each of its symbols, as its length can't be seen from inside it.
    After ``n`` rounds a symbol has at most 2 ** ``n`` words.
    """
    name, at, text = words.hash.copy(), np.arange(len(words)), words.text_of()
    for level in range(1, rounds + 1):
        right = (mix(name + np.uint64(level)) >> np.uint64(63)).astype(bool)
        merge = ~right[:-1] & right[1:] & (text[at[:-1]] == text[at[1:]])
        left = np.flatnonzero(merge)
        name[left] = mix(name[left] * np.uint64(3) + name[left + 1])
        stay = np.append(True, ~merge) if len(at) else np.zeros(0, dtype=bool)
        name, at = name[stay], at[stay]
    return at


def choose_anchors(words: Words, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """For each window, by its first word: the anchor's word and name, and whether it fits."""
    n = len(words)
    grams = words.runs(LEFT + RIGHT + 1)
    named = np.full(n + window, _LAST)
    borders = recompress(words)
    borders = borders[(borders >= LEFT) & (borders < n - RIGHT)]
    named[borders] = grams[borders - LEFT]
    best, where = named[LEFT:LEFT + n].copy(), np.full(n, LEFT)
    for k in range(LEFT + 1, window - RIGHT):
        lower = named[k:k + n] < best
        best[lower], where[lower] = named[k:k + n][lower], k
    fits = np.arange(n) + window <= words.text_end()
    return np.arange(n) + where, best, fits


def _anchor_records(words: Words, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One record per anchor and the hashes of the windows that chose it."""
    anchor_at, name, fits = choose_anchors(words)
    starts = np.flatnonzero(fits)
    if not len(starts):
        return np.zeros(0, dtype=ANCHOR), np.zeros(0, dtype="<u8")
    at = anchor_at[starts]
    new = (np.diff(at, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1)
    head = np.flatnonzero(new)
    text = words.text_of()[starts[head]]
    records = np.zeros(len(head), dtype=ANCHOR)
    records["anchor"] = name[starts[head]]
    records["doc"] = doc_ids[text]
    records["first"] = starts[head] - words.first[text]
    records["shift"] = at[head] - starts[head]
    records["count"] = np.diff(head, append=len(starts))
    return records, words.runs(WINDOW)[starts]


def _settle(records: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark records that equal one of a smaller document in the same task as known repeats.

    Known repeats need no comparison, so they leave their window hashes behind, and a
    passage that fills much of the corpus meets itself in one record per task.
    """
    counts = records["count"].astype(np.int64)
    step = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    content = np.add.reduceat(mix(hashes + mix(step.astype(np.uint64) + np.uint64(1))),
                              np.cumsum(counts) - counts)
    key = mix(content + records["anchor"] * np.uint64(3) + records["shift"])
    _, group = np.unique(key, return_inverse=True)
    owner = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, group, records["doc"])
    known = records["doc"] > owner[group]
    hashes = hashes[np.repeat(~known, counts)]
    records["known"][known] = records["count"][known]
    records["count"][known] = 0
    return records, hashes


def _span_rows(doc: np.ndarray, first: np.ndarray, window: int) -> pa.RecordBatch:
    """Windows to remove as one row per document: packed pairs of first word and end."""
    order = np.lexsort((first, doc))
    doc, first = doc[order], first[order]
    head = np.flatnonzero(np.append(
        True, (doc[1:] != doc[:-1]) | (first[1:] > first[:-1] + window)))
    tail = np.append(head[1:], len(doc)) - 1
    doc, spans = doc[head], np.stack([first[head], first[tail] + window], axis=1).astype("<u4")
    edges = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1], [True]]))
    rows = [spans[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[edges[:-1]], pa.int64()), pa.array(rows, pa.binary())],
        names=["doc_id", "spans"])


def _repeated_windows(records: np.ndarray, hashes: np.ndarray):
    """Windows whose words also start in a document with a smaller id."""
    if not len(records):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    counts = records["count"].astype(np.int64)
    order = np.argsort(records["anchor"], kind="stable")
    anchor, doc = records["anchor"][order], records["doc"][order]
    edge = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    low, high = np.minimum.reduceat(doc, edge), np.maximum.reduceat(doc, edge)
    order = order[np.repeat(low < high, np.diff(edge, append=len(order)))]
    if not len(order):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    window = take_ranges(hashes, np.cumsum(counts) - counts, counts, order)
    shared, counts = records[order], counts[order]
    step = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
    of = np.repeat(np.arange(len(shared)), counts)
    # Equal windows agree in their own 64 bits and in the 64 of their anchor.
    anchor = shared["anchor"][of]
    order = np.lexsort((anchor, window))
    window, anchor, doc = window[order], anchor[order], shared["doc"][of][order]
    edge = np.flatnonzero(np.append(True, (window[1:] != window[:-1]) | (anchor[1:] != anchor[:-1])))
    owner = np.repeat(np.minimum.reduceat(doc, edge), np.diff(edge, append=len(window)))
    later = order[doc > owner]
    first = shared["first"][of][later].astype(np.int64) + step[later]
    return shared["doc"][of][later], first


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and packed word spans that repeat a document with a smaller id."""
    buckets = bucket_count(docs)
    alphabet = Alphabet(WHITE_SPACE, lower=False)

    def forward(held):
        records, hashes = (np.concatenate(parts) for parts in zip(*held, strict=True))
        if len(records):
            records, hashes = _settle(records, hashes)
            # Known repeats only pass through; their documents spread them evenly.
            key = np.where(records["known"] > 0, mix(records["doc"].astype(np.uint64)),
                           records["anchor"])
            yield from pack(key, buckets, records, hashes, records["count"].astype(np.int64))

    def collect(batches):
        held, size = [], 0
        for batch in slices(batches):
            held.append(_anchor_records(read_words(batch.column("text"), alphabet),
                                        batch.column("doc_id").to_numpy(zero_copy_only=False)))
            size += len(held[-1][0])
            if size >= FLUSH_ANCHORS:
                yield from forward(held)
                held, size = [], 0
        if held:
            yield from forward(held)

    def compare(records, hashes):
        known = records["known"] > 0
        met = records[known]
        doc, first = _repeated_windows(records[~known], hashes)
        # A known repeat covers each of its windows, from the first to the last.
        counts = met["known"].astype(np.int64)
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        doc = np.concatenate([doc, np.repeat(met["doc"], counts)])
        first = np.concatenate([first, np.repeat(met["first"].astype(np.int64), counts) + step])
        if len(doc):
            yield _span_rows(doc, first, WINDOW)

    blocks = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(collect, BLOCK)
    return by_bucket(blocks, compare, ANCHOR, np.dtype("<u8"), "doc_id long, spans binary")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window that an earlier document holds too.

    A window is 13 consecutive words, compared exactly; words are what white space
    separates.  A window goes when its words also start somewhere in a document with a
    smaller id, so each passage stays in the first document that holds it.  Windows are
    judged on the input, not on what is left of it.

    Reads ``doc_id`` and ``text`` only.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single
    spaces.  A null text has no words.  A row without ``doc_id`` loses nothing and removes
    nothing.  Rows that share a ``doc_id`` are taken for copies of one row.
    """
    alphabet = Alphabet(WHITE_SPACE, lower=False)

    def cut(batches):
        for batch in slices(batches):
            words = read_words(batch.column("text"), alphabet)
            sizes = np.diff(words.first)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    pairs = np.frombuffer(b"".join(spans), dtype="<u4").reshape(-1, 2)
                    pairs = words.first[row] + np.minimum(pairs, sizes[row]).astype(np.int64)
                    np.add.at(change, pairs[:, 0], 1)
                    np.add.at(change, pairs[:, 1], -1)
            keep = np.cumsum(change)[:-1] == 0
            kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(sizes - kept, pa.int64()), words.joined(keep).cast(pa.string()),
            ], names=["doc_id", "n_words", "n_removed", "kept_text"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Saved, so that the shuffled windows leave the disk before the texts are shuffled.
    spans = saved(repeated_spans(docs), "repeated-spans").groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")

"""Score text quality with attention over passages.

Labels say whether a document is good, not which part of it is bad.  In multiple-instance
learning each document is a bag of passages: every passage is encoded, gated attention
learns from the document labels how much each one matters, and the weighted mean of the
encodings is scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.optimise import Adam, sigmoid
from ripple.llm.tables import training_texts
from ripple.llm.words import WHITE_SPACE, Alphabet, read_words, slices, text_bytes

TRAINING_DOCUMENTS = 6_000
PASSAGE_BYTES = 512
CODE, GATE = 16, 8
EPOCHS, RATE = 300, 0.02

# Kinds of bytes: lower case, upper case, digits, spaces, line ends, sentence marks, other
# signs, and bytes of non-ASCII letters.  A passage is described by which kind follows which.
KINDS = 8
_KIND = np.full(256, 6, dtype=np.int64)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:?'\"()-")):
    _KIND[list(_bytes)] = _kind
_KIND[128:] = 7
# Besides the pairs of kinds: the share of words that repeat the word before them.
FEATURES = KINDS * KINDS + 1


def describe_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and each text's first passage.

    An empty text has one passage without content.
    """
    raw, borders = text_bytes(texts)
    sizes = np.diff(borders)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    inside = np.arange(len(raw)) - np.repeat(borders[:-1], sizes)
    passage = np.repeat(first[:-1], sizes) + inside // PASSAGE_BYTES
    kind = _KIND[raw]
    pair = kind.copy()
    pair[1:] += KINDS * kind[:-1]
    features = np.zeros((first[-1], FEATURES), dtype=np.float32)
    features[:, :-1] = np.bincount(passage * (FEATURES - 1) + pair, minlength=first[-1] * (FEATURES - 1)
                                   ).reshape(-1, FEATURES - 1)
    features /= np.maximum(features.sum(axis=1, keepdims=True), 1)
    words = read_words(texts, Alphabet(WHITE_SPACE, lower=True))
    if len(words) > 1:
        at = passage[words.start]
        same = np.append(False, words.hash[1:] == words.hash[:-1])
        features[:, -1] = (np.bincount(at, weights=same, minlength=first[-1])
                           / np.maximum(np.bincount(at, minlength=first[-1]), 1))
    return np.sqrt(features), first


class QualityModel:
    """Gated attention over encoded passages, after Ilse et al. (2018)."""

    def __init__(self, texts: pd.Series, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, CODE), "encode0": (CODE,), "value": (CODE, GATE), "gate": (CODE, GATE),
                  "gate0": (GATE,), "attend": (GATE,), "judge": (CODE,), "judge0": (1,)}
        self.p = {k: (random.normal(size=s) / np.sqrt(s[0]) if not k.endswith("0") else np.zeros(s)
                      ).astype(np.float32) for k, s in shapes.items()}
        if len(set(labels.tolist())) < 2:
            # Nothing to tell apart: every text gets the one known label, or an even score.
            self.constant = float(labels[0]) if len(labels) else 0.5
            return
        self.constant = None
        parts = [describe_passages(part.column("text")) for part in slices(iter(
            [pa.record_batch({"text": pa.array(texts, pa.string())})]))]
        features = np.concatenate([part for part, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts]))])
        labels, optimiser = labels.astype(np.float32), Adam(self.p, RATE)
        # Both labels weigh the same, however rare one of them is.
        weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum()).astype(np.float32)
        for _ in range(epochs):
            optimiser.step(self._gradients(features, first, labels, weight))

    def _forward(self, x, first):
        p = self.p
        code = np.tanh(x @ p["encode"] + p["encode0"])
        value, gate = np.tanh(code @ p["value"]), sigmoid(code @ p["gate"] + p["gate0"])
        raw = (value * gate) @ p["attend"]
        raw -= np.repeat(np.maximum.reduceat(raw, first[:-1]), np.diff(first))
        share = np.exp(raw)
        share /= np.repeat(np.add.reduceat(share, first[:-1]), np.diff(first))
        bag = np.add.reduceat(code * share[:, None], first[:-1])
        return code, value, gate, share, bag, sigmoid(bag @ p["judge"] + p["judge0"])

    def _gradients(self, x, first, labels, weight):
        p, counts = self.p, np.diff(first)
        code, value, gate, share, bag, score = self._forward(x, first)
        error = (score - labels) * weight
        of_bag = np.repeat(error[:, None] * p["judge"], counts, axis=0)
        of_share = (of_bag * code).sum(axis=1)
        of_raw = share * (of_share - np.repeat(np.add.reduceat(of_share * share, first[:-1]), counts))
        of_value = of_raw[:, None] * p["attend"] * gate * (1 - value ** 2)
        of_gate = of_raw[:, None] * p["attend"] * value * gate * (1 - gate)
        of_code = (of_bag * share[:, None] + of_value @ p["value"].T + of_gate @ p["gate"].T) * (1 - code ** 2)
        return {"encode": x.T @ of_code, "encode0": of_code.sum(axis=0), "value": code.T @ of_value,
                "gate": code.T @ of_gate, "gate0": of_gate.sum(axis=0), "attend": (value * gate).T @ of_raw,
                "judge": bag.T @ error, "judge0": error.sum(keepdims=True)}

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.constant is not None or not len(texts):
            return np.full(len(texts), self.constant or 0.0)
        return self._forward(*describe_passages(texts))[-1].astype(np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from about ``limit`` of the labelled documents (``doc_id``, ``label`` 0 or 1)."""
    sample = training_texts(docs, labels, limit)
    return QualityModel(sample["text"], sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row of ``docs``; 1 is good.

    Whole texts are scored.  A null text counts as empty, and an empty text is scored as one
    passage without content.  Reads ``doc_id`` and ``text`` only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")

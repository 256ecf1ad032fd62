"""Identify a document's language with a recurrent network over its bytes.

Two gated recurrent units read windows of bytes, one in each direction.  Together they label
every position with a language, so a document's probabilities are the mean over all its
bytes, however long it is.  The network is trained by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.optimise import Adam
from ripple.llm.tables import training_texts
from ripple.llm.words import slices, text_bytes

TRAINING_DOCUMENTS = 4_000
WINDOW = 64
HIDDEN = 8
BATCH, STEPS, RATE = 512, 250, 0.02
SCORED_WINDOWS = 4096
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all texts in windows, each window's text, and its number of bytes.

    Windows are padded with zeros.
    """
    raw, borders = text_bytes(texts)
    sizes = np.diff(borders)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    length = np.minimum(sizes[text] - number * WINDOW, WINDOW)
    at = (borders[text] + number * WINDOW)[:, None] + np.arange(WINDOW)
    windows = np.append(_FOLD[raw], np.zeros(WINDOW, dtype=np.uint8))[at]
    windows[np.arange(WINDOW) >= length[:, None]] = 0
    return windows, text, length


class LanguageModel:
    """A bidirectional gated recurrent network that labels every byte."""

    def __init__(self, texts: pd.Series, labels: pd.Series, steps: int = STEPS, seed: int = 0):
        self.languages = sorted(set(labels))
        random, n = np.random.default_rng(seed), len(self.languages)
        self.p = {}
        for way in ("ahead", "back"):
            self.p[f"{way} in"] = random.normal(size=(256, 3 * HIDDEN)) * 0.3
            self.p[f"{way} state"] = random.normal(size=(HIDDEN, 3 * HIDDEN)) / np.sqrt(HIDDEN)
            self.p[f"{way} out"] = random.normal(size=(HIDDEN, n)) / np.sqrt(HIDDEN)
        self.p = {k: v.astype(np.float32) for k, v in (self.p | {"out0": np.zeros(n)}).items()}
        if n < 2:
            return
        windows, text, length = byte_windows(pa.array(texts, pa.string()))
        target = np.searchsorted(self.languages, labels.to_numpy())[text]
        # Each language has the same chance to be drawn.
        chance = (1 / np.bincount(target, minlength=n))[target]
        chance /= chance.sum()
        optimiser = Adam(self.p, RATE)
        for _ in range(steps):
            rows = random.choice(len(windows), BATCH, p=chance)
            optimiser.step(self._gradients(windows[rows].T, target[rows], length[rows]))

    def _states(self, way: str, symbols: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The unit's state after each step; ``symbols`` has one row per step."""
        both = self.p[f"{way} in"], self.p[f"{way} state"]
        # The gates' sigmoid is taken as a tangent of half the sum.
        gate_in, gate_state = (0.5 * part[:, :2 * HIDDEN] for part in both)
        fresh_in, fresh_state = (part[:, 2 * HIDDEN:].copy() for part in both)
        state = np.zeros((symbols.shape[1], HIDDEN), dtype=np.float32)
        states = np.empty((len(symbols), *state.shape), dtype=np.float32)
        for t, row in enumerate(symbols.astype(np.intp)):
            gates = gate_in.take(row, axis=0, mode="clip")
            gates += state @ gate_state
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            reset, hold = gates[:, :HIDDEN], gates[:, HIDDEN:]
            carried = state @ fresh_state
            fresh = fresh_in.take(row, axis=0, mode="clip")
            fresh += reset * carried
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((state, carried, reset, hold, fresh))
            np.subtract(state, fresh, out=states[t])
            states[t] *= hold
            states[t] += fresh
            state = states[t]
        return states

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        raw = ahead.reshape(-1, HIDDEN) @ self.p["ahead out"]
        raw += np.ascontiguousarray(back[::-1]).reshape(-1, HIDDEN) @ self.p["back out"]
        raw += self.p["out0"]
        np.exp(np.clip(raw, -40, 40, out=raw), out=raw)
        raw /= raw @ np.ones((raw.shape[1], 1), dtype=np.float32)
        return raw.reshape(*ahead.shape[:2], -1)

    def _gradients(self, symbols: np.ndarray, target: np.ndarray, length: np.ndarray) -> dict:
        """Backpropagation through time of the mean error over all positions."""
        memory = {"ahead": [], "back": []}
        ahead = self._states("ahead", symbols, memory["ahead"])
        back = self._states("back", symbols[::-1], memory["back"])
        error = self._probabilities(ahead, back)
        error[:, np.arange(len(target)), target] -= 1
        error *= (np.arange(len(symbols))[:, None] < length)[:, :, None] / np.float32(length.sum())
        gradients = {"out0": error.sum(axis=(0, 1))}
        for way, states, rows, wrong in (("ahead", ahead, symbols, error), ("back", back, symbols[::-1], error[::-1])):
            recurrent, out = self.p[f"{way} state"], self.p[f"{way} out"]
            of_in, of_state = np.zeros_like(self.p[f"{way} in"]), np.zeros_like(recurrent)
            later = np.zeros_like(states[0])
            for t in range(len(rows) - 1, -1, -1):
                state, carried, reset, hold, fresh = memory[way][t]
                later = later + wrong[t] @ out.T
                of_fresh = later * (1 - hold) * (1 - fresh ** 2)
                of_hold = later * (state - fresh) * hold * (1 - hold)
                of_reset = of_fresh * carried * reset * (1 - reset)
                of_given = np.concatenate([of_reset, of_hold, of_fresh], axis=1)
                of_carried = np.concatenate([of_reset, of_hold, of_fresh * reset], axis=1)
                np.add.at(of_in, rows[t], of_given)
                of_state += state.T @ of_carried
                later = later * hold + of_carried @ recurrent.T
            gradients |= {f"{way} in": of_in, f"{way} state": of_state,
                          f"{way} out": np.tensordot(states, wrong, axes=([0, 1], [0, 1]))}
        return gradients

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Each text's mean probability of each language over all its bytes."""
        windows, text, length = byte_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(windows), SCORED_WINDOWS):
            part = slice(a, a + SCORED_WINDOWS)
            symbols = np.ascontiguousarray(windows[part].T)
            found = self._probabilities(self._states("ahead", symbols), self._states("back", symbols[::-1]))
            found *= (np.arange(WINDOW)[:, None] < length[part])[:, :, None]
            np.add.at(total, text[part], found.sum(axis=0))
        return total / np.maximum(np.bincount(text, weights=length, minlength=len(texts)), 1)[:, None]


def fit_language(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from about ``limit`` labelled documents (``doc_id``, ``label``: a language)."""
    sample = training_texts(docs, labels, limit)
    sample = sample[sample["text"] != ""]
    return LanguageModel(sample["text"], sample["label"])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every row of ``docs``.

    Whole texts are read.  Null texts and texts without a letter get ``und`` and score 0, as
    does everything if no language was learned.  Reads ``doc_id`` and ``text`` only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in slices(batches):
            texts = batch.column("text")
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1:
                chances = shared.value.pooled(texts)
                best[known], score[known] = chances.argmax(axis=1)[known], chances.max(axis=1)[known]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")

"""Score documents for toxic language, also where words are disguised.

Disguised words are restored first (see :mod:`ripple.llm.deobfuscation`).  The restored
text is scored by words and word beginnings that labelled documents tie to toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.deobfuscation import LEET, LetterModel, Restorer, count_triples
from ripple.llm.tables import training_texts
from ripple.llm.words import ASCII_NON_ALNUM, WHITE_SPACE, Alphabet, Words, read_words, slices, word_hashes

TRAINING_DOCUMENTS = 12_000
# Rows and bytes of training texts looked at together on the driver.
PART_ROWS, PART_BYTES = 500, 1 << 20
# Whole words, and beginnings of so many bytes.
FEATURES = (None, 4, 5, 6)
# Least share of a toxic word's uses that are in toxic documents.
MIN_SHARE = 0.75
# Chance that any word at all is tied to toxicity by accident.
ERROR_RATE = 0.01
# Fewest single characters in a row that are read as spaced words.
SPACED = 3

PLAIN = Alphabet(ASCII_NON_ALNUM, lower=True)
TYPED = Alphabet(WHITE_SPACE, lower=True)


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in chars if ord(c) < 128]] = True
    return table


_LETTER = _table("abcdefghijklmnopqrstuvwxyz")
_LETTER[128:] = True
_DIGIT = _table("0123456789")
_SIGN = _table("".join(LEET))
_MARK = _table("".join(map(chr, ASCII_NON_ALNUM)))
# Bytes of the character that starts with a byte; 0 within a character.
_WIDTH = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


def disguised_words(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Words that look disguised, as typed, and the row of each.

    These are words with a digit or sign that could stand for a letter, with a mark between
    letters, or with a letter three times in a row, and runs of single characters.  Numbers
    are no words.
    """
    words = read_words(texts, TYPED)
    if not len(words):
        return [], np.zeros(0, dtype=np.int64)
    size, text = len(words.buffer), words.text_of()
    padded = np.append(words.buffer, np.zeros(8, dtype=np.uint8))
    raw, second, third = (padded[k:k + size] for k in range(3))

    def count(found: np.ndarray, length: int = 1) -> np.ndarray:
        """How many sequences of ``length`` bytes, found at their first, lie within each word."""
        total = np.concatenate([[0], np.cumsum(found, dtype=np.int32)], dtype=np.int32)
        return total[np.maximum(words.end - length + 1, words.start)] - total[words.start]

    letters, digits = count(_LETTER[raw] | (raw == ord("@"))), count(_DIGIT[raw])
    odd = (count(_SIGN[raw]) > 0) | (count(_MARK[second] & _LETTER[third], 3) > 0)
    odd |= count((raw == 0xE2) & (second == 0x82) & (third == 0xAC), 3) > 0  # the euro sign
    for width in (1, 2, 3):
        same = _LETTER[raw] & (_WIDTH[raw] == width)
        for k in range(2 * width):
            same &= padded[k:k + size] == padded[k + width:k + width + size]
        odd |= count(same, 3 * width) > 0
    found = np.flatnonzero(odd & ((letters > 0) | (digits == 0)))
    typed = [word.decode(errors="replace") for word in words.spelled(found)]
    rows = text[found].tolist()
    # Marks around a single letter, as at the end of a sentence, don't end a run.
    single = (count(_WIDTH[raw] > 0) == 1) | (count((_WIDTH[raw] > 0) & ~_MARK[raw]) == 1)
    change = np.append(True, (single[1:] != single[:-1]) | (text[1:] != text[:-1]))
    head = np.flatnonzero(change)
    length = np.diff(head, append=len(words))
    spaced = single[head] & (length >= SPACED) & (np.add.reduceat(letters, head) > 0)
    for k, n in zip(head[spaced].tolist(), length[spaced].tolist(), strict=True):
        typed.append(words.run_text(k, n).decode(errors="replace"))
        rows.append(int(text[k]))
    return typed, np.array(rows, dtype=np.int64)


def _feature(words: Words, length: int | None) -> np.ndarray:
    """Hashes of each word, or of the first ``length`` bytes of longer words."""
    if length is None:
        return words.hash
    cut = np.minimum(words.end, words.start + length)
    return np.where(cut < words.end, word_hashes(words.buffer, words.start, cut) + np.uint64(length), 0)


def _parts(texts: pd.Series) -> Iterator[pa.Array]:
    rows = (texts.iloc[first:first + PART_ROWS] for first in range(0, len(texts), PART_ROWS))
    batches = (pa.record_batch({"text": pa.array(part, pa.string())}) for part in rows)
    for part in slices(batches, limit=PART_BYTES):
        yield part.column("text")


class ToxicityModel:
    """Toxic words with the share of their uses that are in toxic documents.

    Disguised words are restored by ``letters``, or else by the letters of the given texts.
    """

    def __init__(self, texts: pd.Series, labels: np.ndarray, letters: LetterModel | None = None):
        toxic = labels.astype(bool)
        bad = self._count_uses(texts[toxic], None)
        good = self._count_uses(texts[~toxic], bad)
        self.restorer = Restorer(letters or LetterModel(
            (int(triple), int(n)) for part in _parts(texts) for triple, n in zip(*count_triples(part), strict=True)))
        rate = min(max(toxic.mean(), 1e-6), 1 - 1e-6) if len(toxic) else 0.5
        hashes, shares = [], []
        for (values, n), others in zip(bad, good, strict=True):
            share = n / (n + others)
            with np.errstate(divide="ignore", invalid="ignore"):
                surprise = n * np.log(share / rate) + np.where(
                    others > 0, others * np.log((1 - share) / (1 - rate)), 0)
            surprise = np.nan_to_num(surprise, nan=0.0)
            sure = (share > MIN_SHARE) & (share > rate) & (surprise > np.log(max(len(values), 1) / ERROR_RATE))
            hashes.append(values[sure])
            shares.append(((n + 0.5) / (n + others + 1))[sure])
        self.hashes, self.shares = np.concatenate(hashes), np.concatenate(shares)
        order = np.argsort(self.hashes)
        self.hashes, self.shares = self.hashes[order], self.shares[order]
        self.leak = 0.0
        if len(labels):
            unseen = np.concatenate([self.score(part) for part in _parts(texts)]) == 0
            self.leak = min(0.49, (labels[unseen].sum() + 0.5) / (unseen.sum() + 1))

    @staticmethod
    def _count_uses(texts: pd.Series, known: list | None) -> list:
        """In how many ways each word and beginning is used in some texts.

        Copies repeat a word with its neighbours, so a word counts once for each pair of
        neighbours, and a beginning once for each word that has it.  With ``known``, the uses
        in toxic texts, only those features are counted, and no further than it takes to see
        that they aren't toxic.
        """
        result = []
        # One kind at a time, which takes a fraction of the memory.
        for kind, length in enumerate(FEATURES):
            values, limit = known[kind] if known else (np.zeros(0, np.uint64), None)
            harmless = np.zeros(len(values), dtype=bool)
            features, uses = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for part in _parts(texts):
                words = read_words(part, PLAIN)
                context = np.zeros(len(words), dtype=np.uint64)
                context[1:] += words.hash[:-1]
                context[:-1] += words.hash[1:] * np.uint64(3)
                feature = _feature(words, length)
                use = feature * np.uint64(5) + (context if length is None else words.hash)
                use, at = np.unique(use, return_index=True)
                feature = feature[at]
                wanted = feature != 0
                if known:
                    which = np.minimum(np.searchsorted(values, feature), max(len(values) - 1, 0))
                    wanted &= (values[which] == feature) if len(values) else False
                    seen = np.bincount(which[wanted], minlength=len(values))[:len(values)]
                    harmless |= seen * MIN_SHARE > limit * (1 - MIN_SHARE)
                    wanted[wanted] = ~harmless[which[wanted]]
                features.append(feature[wanted])
                uses.append(use[wanted])
            _, at = np.unique(np.concatenate(uses), return_index=True)
            found, n = np.unique(np.concatenate(features)[at], return_counts=True)
            if known:
                total = np.zeros(len(values))
                total[np.searchsorted(values, found)] = n
                result.append(np.where(harmless, np.inf, total))
            else:
                result.append((found, n))
        return result

    def _evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, words and shares of the toxic words found."""
        rows, found, shares = [], [], []
        sieve = np.zeros(1 << 16, dtype=bool)
        sieve[self.hashes & np.uint64(len(sieve) - 1)] = True
        text = words.text_of()
        for length in FEATURES if len(self.hashes) else []:
            feature = _feature(words, length)
            maybe = np.flatnonzero(sieve[feature & np.uint64(len(sieve) - 1)])
            at = np.minimum(np.searchsorted(self.hashes, feature[maybe]), len(self.hashes) - 1)
            same = self.hashes[at] == feature[maybe]
            rows.append(text[maybe[same]])
            found.append(words.hash[maybe[same]])
            shares.append(self.shares[at[same]])
        return tuple(np.concatenate(part) if part else np.zeros(0) for part in (rows, found, shares))

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that a text is toxic: that any of its toxic words is meant so."""
        typed, owner = disguised_words(texts)
        restored = read_words(pa.array([self.restorer.restore(t) for t in typed], pa.string()), PLAIN)
        evidence = [self._evidence(read_words(texts, PLAIN)), self._evidence(restored)]
        if len(evidence[1][0]):
            evidence[1] = owner[evidence[1][0].astype(np.int64)], *evidence[1][1:]
        rows, words, shares = (np.concatenate(part) for part in zip(*evidence, strict=True))
        order = np.lexsort((-shares, words, rows))
        rows, words, shares = rows[order].astype(np.int64), words[order], shares[order]
        # A word counts once for each text, by its surest feature.
        once = np.ones(len(rows), dtype=bool)
        once[1:] = (rows[1:] != rows[:-1]) | (words[1:] != words[:-1])
        clean = np.bincount(rows[once], weights=np.log1p(-shares[once]), minlength=len(texts))
        return 1 - (1 - self.leak) * np.exp(clean)


def learn_letters(docs: DataFrame) -> LetterModel:
    """Count which letters follow each other in the whole texts of all documents."""

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in count_triples(batch.column("text"))],
                                             names=["triple", "n"])

    counted = docs.select("text").mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    return LetterModel(zip(*(found[name].to_numpy().tolist() for name in ("triple", "n")), strict=True))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn toxic words from about ``limit`` of the labelled documents (``doc_id``, ``label`` 0 or 1).

    The letter sequences that disguised words are restored by come from all of ``docs``.
    """
    letters = learn_letters(docs)
    sample = training_texts(docs, labels, limit)
    return ToxicityModel(sample["text"], sample["label"].to_numpy(), letters)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row of ``docs``.

    Whole texts are scored.  Null, empty and unsuspicious texts get the share of toxic
    documents among training texts without a toxic word.  Reads ``doc_id`` and ``text`` only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs``, with all its columns, without texts that score ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(shared.value.score(batch.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)

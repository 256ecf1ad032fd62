"""Encode texts with a given byte-pair vocabulary with word ends, and decode ids.

Most words of a corpus are the same few thousand.  Their ids are computed once and compiled
into a lexicon that each machine maps into memory; words outside it are merged exactly, pair
by pair, as the vocabulary's merge ranks say.  Ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ripple.llm.exact_dedup import misra_gries
from ripple.llm.lexicon import Lexicon, build_lexicon
from ripple.llm.packed import take_ranges
from ripple.llm.words import WHITE_SPACE, Alphabet, read_words, slices
from ripple.session import work_path
from ripple.sources import fs

ALPHABET = Alphabet(WHITE_SPACE, lower=False)
LEXICON_WORDS = 50_000
# Text encoded at once; its words and ids take a multiple of this.
ENCODED_BYTES = 2 << 20
# Ids decoded at once; their text takes a multiple of this.
DECODED_BYTES = 1 << 20
# Words merged at once; each takes some hundred bytes until it is one array with the others.
MERGED_WORDS = 1 << 13


def vocabulary_file(path: str | None = None) -> str:
    """The content of a vocabulary file; by default the word vocabulary of TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class Merger:
    """Ids of many words at once, by merging pairs in the order of their ranks."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        library = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special or ["\0\0"])) + ")")
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        # Ids of single characters, within a word and at its end.
        self.inner, self.last = np.zeros(512, dtype=np.int64), np.zeros(512, dtype=np.int64)
        for code in range(512):
            self.inner[code] = vocabulary.get(chr(code), 0)
            self.last[code] = vocabulary.get(chr(code) + end, 0)
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]])
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.rank = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.rank], pairs[self.rank, 2]

    def _pieces(self, texts: list[str]) -> list[list[str]]:
        """Split each text as the vocabulary's rules say; all of them in one call."""
        joined = self.normalizer.normalize_str(" ".join(texts))
        borders = [k for k, char in enumerate(joined) if char == " "]
        if len(borders) != len(texts) - 1:
            # Some text holds white space of its own once it is normalised.
            if len(texts) == 1:
                return [[piece for piece, _ in self.splitter.pre_tokenize_str(joined)]]
            half = len(texts) // 2
            return self._pieces(texts[:half]) + self._pieces(texts[half:])
        found, row = [[] for _ in texts], 0
        borders.append(len(joined))
        for piece, (start, _) in self.splitter.pre_tokenize_str(joined):
            while start > borders[row]:
                row += 1
            found[row].append(piece)
        return found

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after the other, and the number of ids of each."""
        found = [self._encode(words[k:k + MERGED_WORDS]) for k in range(0, max(len(words), 1), MERGED_WORDS)]
        ids, counts = zip(*found, strict=True)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [(k, part) for k, word in enumerate(words)
                 for part in self.find_special.split(word.decode(errors="replace")) if part]
        plain = [part for _, part in parts if part not in self.special]
        split = iter(self._pieces(plain) if plain else [])
        pieces, owner = [], []
        for k, part in parts:
            # A special token is one symbol, outside the range of characters that merge.
            found = [chr(0xF0000 + self.special[part])] if part in self.special else next(split)
            pieces += found
            owner += [k] * len(found)
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        symbols = self.inner[np.minimum(codes, 511)]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[np.minimum(codes[ends], 511)]
        symbols = np.where(codes >= 0xF0000, codes - 0xF0000, symbols)
        symbols, piece = self._merge(symbols, np.repeat(np.arange(len(sizes)), sizes))
        return symbols, np.bincount(np.array(owner, dtype=np.int64)[piece], minlength=len(words))

    def _merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In each piece, merge its best pair until no piece has one left."""
        done = []
        while len(symbols):
            pair = np.append(symbols[:-1] << 32 | symbols[1:], -1)
            pair[:-1][piece[1:] != piece[:-1]] = -1
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where(self.keys[at] == pair, self.rank[at], len(self.keys))
            head = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            size = np.diff(head, append=len(piece))
            best = np.repeat(np.minimum.reduceat(rank, head), size)
            going = best < len(self.keys)
            done.append((symbols[~going], piece[~going]))
            merge = going & (rank == best)
            # Of overlapping pairs, as in a run of one symbol, every other one merges.
            run = np.arange(len(merge)) - np.maximum.accumulate(np.where(merge, 0, np.arange(len(merge)) + 1))
            merge &= run % 2 == 0
            symbols = np.where(merge, self.merged[at], symbols)
            going[1:] &= ~merge[:-1]
            symbols, piece = symbols[going], piece[going]
        if not done:
            return symbols, piece
        symbols, piece = (np.concatenate(part) for part in zip(*done, strict=True))
        order = np.argsort(piece, kind="stable")
        return symbols[order], piece[order]


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all documents, at most ``limit`` of them."""

    def count(batches):
        spelled, found = {}, None

        def parts():
            for batch in slices(batches):
                words = read_words(batch.column("text"), ALPHABET)
                values, at, n = np.unique(words.hash, return_index=True, return_counts=True)
                # Only words that can enter the summary are spelled out.
                often = np.argsort(-n, kind="stable")[:limit]
                spelled.update(zip(values[often].tolist(), words.spelled(at[often]), strict=True))
                yield values[often], n[often]

        found, n = misra_gries(parts(), limit)
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([spelled[value] for value in found.tolist()], pa.binary()),
            "n": pa.array(n, pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word binary, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [bytes(row[0]) for row in top.collect()]


def share_lexicon(docs: DataFrame, merger: Merger, limit: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of ``docs`` and hand the file to every executor."""
    spark = docs.sparkSession
    path, words = work_path(spark, "lexicon"), frequent_words(docs, limit)
    ids, counts = merger.encode(words)
    outputs = np.split(ids, np.cumsum(counts)[:-1]) if words else []
    fs.write_bytes(spark, path, build_lexicon(zip(words, map(np.ndarray.tolist, outputs), strict=True)))
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode(docs: DataFrame, tokenizer_json: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every text: ``doc_id`` and ``token_ids``, one row per input row.

    ``tokenizer_json`` is the content of a vocabulary file whose model is byte-pair encoding
    with a word end suffix and whose words never span white space.  Special tokens in a text
    get their own ids and none are added.  A null text counts as empty and has no ids.  Reads
    ``doc_id`` and ``text`` only.
    """
    name = share_lexicon(docs, Merger(tokenizer_json), lexicon_words)

    def run(batches):
        merger, lexicon = Merger(tokenizer_json), Lexicon(SparkFiles.get(name))
        for batch in slices(batches, limit=ENCODED_BYTES):
            words = read_words(batch.column("text"), ALPHABET)
            _, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
            number = lexicon.find(words.buffer, words.start[at], words.end[at])
            unseen = np.flatnonzero(number < 0)
            merged, sizes = merger.encode(words.spelled(at[unseen]))
            first = lexicon.ends[number].astype(np.int64)
            counts = lexicon.ends[np.minimum(number + 1, len(lexicon.ends) - 1)] - first
            counts[unseen] = sizes
            first[unseen] = len(lexicon.numbers) + np.cumsum(counts[unseen]) - counts[unseen]
            numbers = np.concatenate([lexicon.numbers, merged])
            ids = take_ranges(numbers, first, counts, which).astype(np.int32)
            borders = np.concatenate([[0], np.cumsum(counts[which])])[words.first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(borders), pa.array(ids))],
                names=["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded_text`` to rows of :func:`encode`: the tokens, joined by single spaces.

    The vocabulary has no decoder of its own, so word ends stay visible in the text.  Ids
    outside the vocabulary and null lists decode to nothing.
    """
    spec = json.loads(tokenizer_json)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    spelled = [b""] * (max(tokens.values()) + 1)
    for token, number in tokens.items():
        spelled[number] = token.encode() + b" "
    flat, size = np.frombuffer(b"".join(spelled), dtype=np.uint8), np.array([len(t) for t in spelled])
    first = np.cumsum(size) - size

    def run(batches):
        for batch in slices(batches, "token_ids", limit=DECODED_BYTES):
            lists = batch.column("token_ids")
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            known = (ids >= 0) & (ids < len(size))
            row = np.repeat(np.arange(len(counts)), counts)[known]
            ids = ids[known]
            length = np.bincount(row, weights=size[ids], minlength=len(counts)).astype(np.int64)
            text = take_ranges(flat, first, size, ids)
            # The space after each text's last token goes.
            ends = np.cumsum(length)
            text = np.delete(text, ends[length > 0] - 1)
            borders = np.concatenate([[0], np.cumsum(np.maximum(length - 1, 0))])
            decoded = pa.LargeStringArray.from_buffers(
                len(counts), pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(text.tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded.cast(pa.string())],
                                             names=[*batch.schema.names, "decoded_text"])

    encoded = encoded.select("doc_id", "token_ids")
    return encoded.mapInArrow(run, "doc_id long, token_ids array<int>, decoded_text string")

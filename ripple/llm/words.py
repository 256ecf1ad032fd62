"""Words of whole text columns as NumPy arrays.

Several operators compare texts by their words or by runs of consecutive words.
They read an Arrow text column here as one byte buffer: word borders and 64-bit word
hashes come from a few vectorised passes, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
WHITE_SPACE = b" \t\n\v\f\r"
# ASCII bytes that are neither digits nor letters.
ASCII_NON_ALNUM = bytes(b for b in range(128) if not chr(b).isalnum())

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` values, by its first; the last few runs are cut short."""
    total = np.zeros(len(hashes), dtype=np.uint64)
    factor = 1
    for k in range(min(length, len(hashes))):
        total[: len(hashes) - k] += hashes[k:] * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 % (1 << 64) | 1
    return mix(total)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes separate words, and whether A-Z count as a-z."""

    separators: bytes
    lower: bool

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.ones(256, dtype=bool)
        inside[list(self.separators)] = False
        folded = np.arange(256, dtype=np.uint8)
        if self.lower:
            folded[65:91] += 32
        return inside, folded


@dataclass
class Words:
    """The words of a column: byte borders, hashes, and each text's first word."""

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """For each word, the row of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def text_end(self) -> np.ndarray:
        """For each word, the number of the word that follows its text."""
        return np.repeat(self.first[1:], np.diff(self.first))

    def runs(self, length: int) -> np.ndarray:
        """A hash for each run of ``length`` words, by its first word.

        Runs that would leave their text have meaningless values.
        """
        return run_hashes(self.hash, length)

    def run_text(self, word: int, length: int) -> bytes:
        """The words of one run, joined by single spaces."""
        ends = zip(self.start[word:word + length], self.end[word:word + length], strict=True)
        return b" ".join(self.buffer[a:b].tobytes() for a, b in ends)

    def spelled(self, rows: np.ndarray) -> list[bytes]:
        """The bytes of single words."""
        data = self.buffer.tobytes()
        return [data[a:b] for a, b in zip(self.start[rows].tolist(), self.end[rows].tolist(), strict=True)]

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words joined by single spaces."""
        kept = np.flatnonzero(keep)
        length = (self.end - self.start)[kept]
        counts = np.concatenate([[0], np.cumsum(keep)])[self.first]
        last = np.zeros(len(kept), dtype=bool)
        last[counts[1:][np.diff(counts) > 0] - 1] = True
        size = length + ~last
        out_end = np.cumsum(size)
        source = np.repeat(self.start[kept] - (out_end - size), size)
        source += np.arange(len(source))
        out = np.append(self.buffer, np.uint8(32))[source]
        out[(out_end - 1)[~last]] = 32
        offsets = np.concatenate([[0], out_end])[counts].astype(np.int64)
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out.tobytes())
        )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A column's bytes and the border of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    whole = np.frombuffer(data, dtype=np.uint8)
    return whole[borders[0]:borders[-1]], borders - borders[0]


def read_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Split every text of a column into words."""
    raw, borders = text_bytes(texts)
    inside_table, folded = alphabet.tables()
    inside = inside_table[raw]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = np.diff(borders) > 0
    first_byte, last_byte = borders[:-1][filled], borders[1:][filled] - 1
    begins[first_byte] = inside[first_byte]
    finishes[last_byte] = inside[last_byte]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    buffer = folded[raw] if alphabet.lower else raw
    return Words(buffer, start, end, word_hashes(buffer, start, end), np.searchsorted(start, borders))


def word_hashes(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash every word eight bytes at a time."""
    padded = np.concatenate([buffer, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(buffer) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    value = (end - start).astype(np.uint64)
    rows, at, left = slice(None), start, end - start
    while len(at):
        value[rows] = mix(value[rows] * np.uint64(0x9E3779B97F4A7C15)
                          + (eight[at] & _LOW_BYTES[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return value


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of one column.

    A longer text is a slice of its own.  The column may also hold lists of 32-bit numbers.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = (pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type)
                 else pc.binary_length(values))
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        parts = np.cumsum(sizes) // limit
        edges = np.flatnonzero(np.diff(parts, prepend=-1, append=parts[-1] + 1 if len(parts) else 0))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(a, b - a)

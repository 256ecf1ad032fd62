"""Find phrases: words that stand together far more often than apart.

A phrase can only be frequent if both its subphrases (all words but the last, all but the
first) are.  So phrases are counted by length, each in a scan of its own that leaves out what
the one before has ruled out.  Which phrases are frequent travels to the tasks as a bitmap
that grows with their number.  Phrases are counted by the names of their words, 64 bits
each; only those that may be returned are spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripple.llm.packed import take_ranges
from ripple.llm.tables import saved
from ripple.llm.words import Alphabet, Words, mix, read_words, run_hashes, slices
from ripple.session import work_path
from ripple.sources import fs

# A phrase never crosses one of these; blanks and tabs part its words.
BREAKS = b".,;:!?\n\v\f\r"
ALPHABET = Alphabet(BREAKS + b" \t", lower=True)
LONGEST = 4
# Bits for each frequent phrase, at least.  Phrases that share a bit only make others be
# counted that need not be.
BITS_PER_PHRASE = 8
# Bits in one value of Spark's bitmap functions.
BITMAP_BITS = 1 << 15
# Parts in which a language's phrases are ranked before its best are brought together.
RANKED_PARTS = 16


def piece_numbers(words: Words) -> np.ndarray:
    """For each word, a number that its neighbours share unless a break or a text's end parts them."""
    breaks = np.zeros(256, dtype=bool)
    breaks[list(BREAKS)] = True
    return np.cumsum(breaks[words.buffer], dtype=np.int64)[words.start] + words.text_of()


def named_words(batch: pa.RecordBatch) -> tuple[Words, pa.Array]:
    """The words of a slice, with hashes that differ between languages, and each text's language."""
    words = read_words(batch.column("text"), ALPHABET)
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little")
                      for name in langs.dictionary.to_pylist()], dtype=np.uint64)
    lang = langs.indices.to_numpy()[words.text_of()]
    return replace(words, hash=mix(words.hash + salts[lang])), batch.column("lang")


def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, langs = named_words(batch)
    names, first, times = np.unique(words.hash, return_index=True, return_counts=True)
    size = words.end - words.start
    spelled = pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(np.concatenate([[0], np.cumsum(size[first])]).astype(np.int64)),
        pa.py_buffer(take_ranges(words.buffer, words.start, size, first).tobytes()))
    return pa.RecordBatch.from_arrays([
        pa.array(names.view(np.int64)), pc.take(langs, pa.array(words.text_of()[first])),
        spelled.cast(pa.string()), pa.array(times.astype(np.int64)),
    ], names=["name", "lang", "word", "n"])


def marked(bitmap: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether the bit of each name is set."""
    bit = names & np.uint64(8 * len(bitmap) - 1)
    return bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def count_phrases(batch: pa.RecordBatch, length: int, frequent: np.ndarray, shard: int, shards: int) -> pa.RecordBatch:
    """The phrases of ``length`` words in one shard whose subphrases are both marked as ``frequent``."""
    words, _ = named_words(batch)
    piece, known = piece_numbers(words), marked(frequent, words.runs(length - 1))
    due = np.flatnonzero(known[:-1] & known[1:])
    due = due[due + length <= len(words)]
    due = due[piece[due] == piece[due + length - 1]]
    names = words.runs(length)[due]
    if shards > 1:
        chosen = (names >> np.uint64(32)) % np.uint64(shards) == shard
        due, names = due[chosen], names[chosen]
    _, first, times = np.unique(names, return_index=True, return_counts=True)
    columns = [pa.array(words.hash[due[first] + k].view(np.int64)) for k in range(length)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(times.astype(np.int64))], names=[*_columns(length), "n"])


def _columns(length: int) -> list[str]:
    return [f"word{k}" for k in range(length)]


def share_bitmap(phrases: DataFrame, length: int) -> str:
    """Mark phrases (``names``) of one length in a bitmap and hand the file to every executor."""
    bits = max(BITMAP_BITS, 1 << (BITS_PER_PHRASE * phrases.count()).bit_length())

    def place(batches):
        for batch in batches:
            names = batch.column("names").flatten().to_numpy().view(np.uint64)
            bit = run_hashes(names, length)[::length] & np.uint64(bits - 1)
            # Spark's bitmap functions count from one.
            yield pa.RecordBatch.from_arrays([pa.array(bit.astype(np.int64) + 1)], names=["bit"])

    parts = phrases.select("names").mapInArrow(place, "bit long").groupBy(
        F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")).toArrow()
    bitmap = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for part, content in zip(parts["part"].to_pylist(), parts["bitmap"], strict=True):
        bitmap[part - 1] = np.frombuffer(content.as_buffer(), dtype=np.uint8)
    spark = phrases.sparkSession
    path = work_path(spark, "frequent-phrases")
    fs.write_bytes(spark, path, bitmap.tobytes())
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def frequent_phrases(docs: DataFrame, least: int = 30, shards: int = 1) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words that occur at least ``least`` times in a language.

    Reads ``lang`` and ``text``.  Returns the phrases (``names``, those of their words, and
    ``n``), and all words (``name``, ``lang``, ``word``, ``n``).  The phrases of each length
    are counted in ``shards`` scans, of which the disk holds one at a time.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def scan_words(batches):
        yield from map(count_words, slices(batches))

    words = saved(texts.mapInArrow(scan_words, "name long, lang string, word string, n long").groupBy(
        "name", "lang", "word").agg(F.sum("n").alias("n")), "words")
    found = [words.where(F.col("n") >= least).select(F.array("name").alias("names"), "n")]
    for length in range(2, LONGEST + 1):
        file, columns = share_bitmap(found[-1], length - 1), _columns(length)
        parts = []
        for shard in range(shards):

            def scan(batches: Iterator, file=file, length=length, shard=shard):
                frequent = np.memmap(SparkFiles.get(file), dtype=np.uint8, mode="r")
                for batch in slices(batches):
                    yield count_phrases(batch, length, frequent, shard, shards)

            counted = texts.mapInArrow(scan, ", ".join(f"{name} long" for name in [*columns, "n"]))
            parts.append(saved(counted.groupBy(*columns).agg(F.sum("n").alias("n")).where(
                F.col("n") >= least).select(F.array(*columns).alias("names"), "n"), "phrases"))
        found.append(reduce(DataFrame.unionByName, parts))
    return reduce(DataFrame.unionByName, found), words


def score_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase's count ``a``, and the cut into two parts that scores lowest.

    The score is ``2000000 * a / (l + r)``, rounded down, for parts with counts ``l`` and
    ``r``: a million if the parts only occur together.  Of equal cuts the first counts.
    """
    cuts = phrases.where("size(names) > 1").withColumn("k", F.explode(F.expr("sequence(1, size(names) - 1)"))).selectExpr(
        "names", "n as a", "k", "slice(names, 1, k) as left_part", "slice(names, k + 1, size(names)) as right_part")
    for part, name in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(phrases.select(F.col("names").alias(part), F.col("n").alias(name)), part)
    # Decimals, as the product may need more than 64 bits.
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    lowest = cuts.groupBy("names", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("names", "a", "cut.l", "cut.r", "cut.score")


def _within_longer(phrases: DataFrame) -> DataFrame:
    """For each phrase inside a longer one, the largest count of such a longer one."""
    inner = phrases.where("size(names) > 2").withColumn("length", F.explode(F.expr("sequence(2, size(names) - 1)"))).withColumn(
        "first", F.explode(F.expr("sequence(1, size(names) - length + 1)")))
    return inner.selectExpr("n", "slice(names, first, length) as names").groupBy("names").agg(F.max("n").alias("longer"))


def spell(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``lang`` and ``phrase``, the words joined by single spaces, to distinct ``names``."""
    each = phrases.select("names", F.posexplode("names").alias("at", "name")).join(words.select("name", "lang", "word"), "name")
    spelled = each.groupBy("names", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("found"))
    return phrases.join(spelled.select("names", "lang", F.array_join("found.word", " ").alias("phrase")), "names")


def mine_phrases(docs: DataFrame, least: int = 30, percent: int = 80, top: int = 2000, shards: int = 1) -> DataFrame:
    """The strongest phrases of two to four words of each language.

    Words are what blanks and tabs separate, with A-Z lower-cased; phrases don't cross
    ``.,;:!?`` or line breaks.  Candidates occur at least ``least`` times, overlaps included.
    One that lies within a longer candidate is dropped if that one occurs at least
    ``percent`` % as often.  The rest is ranked by :func:`score_cuts`, then count, then text.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its
    parts), ``n`` (all words of the language) and ``score``.  A null language is ``und``, a
    null text has no words, and repeated rows count as often as they occur.  An empty table
    gives no rows.
    """
    phrases, words = frequent_phrases(docs, least, shards)
    repeated = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * percent
    kept = score_cuts(phrases).join(_within_longer(phrases), "names", "left").where(
        F.coalesce(~repeated, F.lit(True))).drop("longer")
    ranked = spell(kept, words.where(F.col("n") >= least)).withColumn(
        "part", F.pmod(F.xxhash64("names"), F.lit(RANKED_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")

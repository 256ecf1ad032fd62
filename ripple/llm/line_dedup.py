"""Remove lines that other documents hold too.

Boilerplate such as licence notes or navigation bars repeats line by line across
documents.  One copy of each such line stays: the one in the document with the smallest
id.  Only hashes travel through the shuffles that compare lines; each text moves once,
when its remaining lines are put together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.llm.tables import saved

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(docs: DataFrame) -> DataFrame:
    """The long enough lines of all documents: id, text hash, position, 128-bit key hash."""
    key = F.translate(F.btrim(F.col("_line"), F.lit(WHITE_SPACE)), UPPER, LOWER)
    return (
        docs.where("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("_text_hash"),
                F.posexplode(F.split("text", "\n", -1)).alias("_at", "_line"))
        .select("doc_id", "_text_hash", "_at", key.alias("_key"))
    )


def drop_repeated_lines(docs: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """Drop lines held by ``min_documents`` documents or more, except in the first of them.

    Lines are compared without outer white space and with A-Z lower-cased; keys shorter
    than ``min_length`` characters always stay.  Reads ``doc_id`` and ``text`` only, so
    other columns may have any names.  Returns one row per input row: ``doc_id``,
    ``n_lines``, ``n_dropped`` and ``kept_text``.

    A null or empty text is one empty line.  A row without ``doc_id`` stays whole and
    counts for no line.  Rows that share a ``doc_id`` are one document.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = _lines(docs).where(F.length("_key") >= min_length).select(
        "doc_id", "_text_hash", "_at",
        F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2"))
    holders = hashed.groupBy("_h1", "_h2").agg(
        F.min("doc_id").alias("_owner"), F.max("doc_id").alias("_last"),
        *([F.countDistinct("doc_id").alias("_n")] if min_documents > 2 else []))
    # Two different ids already show that a line has two documents, without a distinct count.
    repeated = holders.where("_owner < _last")
    if min_documents > 2:
        repeated = repeated.where(F.col("_n") >= min_documents)
    repeated = saved(repeated.select("_h1", "_h2", "_owner"), "repeated-lines")
    dropped = (
        hashed.join(repeated, ["_h1", "_h2"]).where("doc_id > _owner")
        .groupBy("doc_id", "_text_hash").agg(F.sort_array(F.collect_set("_at")).alias("_gone"))
    )
    lines = F.split("text", "\n", -1)
    whole = docs.withColumn("_text_hash", F.xxhash64("text")).join(
        dropped, ["doc_id", "_text_hash"], "left"
    ).select("doc_id", "text", F.size(lines).alias("_size"),
             F.coalesce("_gone", F.array().cast("array<int>")).alias("_gone"))
    # One flag per line, made from the gaps between dropped positions in linear time.
    flags = F.flatten(F.zip_with(
        F.concat(F.array(F.lit(-1)), F.col("_gone")), F.concat(F.col("_gone"), F.array("_size")),
        lambda a, b: F.concat(F.array_repeat(F.lit(True), F.when(a < 0, 0).otherwise(1)),
                              F.array_repeat(F.lit(False), b - a - 1))))
    kept = F.array_join(F.zip_with(lines, flags, lambda line, gone: F.when(~gone, line)), "\n")
    return whole.select(
        "doc_id", F.col("_size").cast("long").alias("n_lines"),
        F.size("_gone").cast("long").alias("n_dropped"),
        F.when(F.size("_gone") == 0, F.col("text")).otherwise(kept).alias("kept_text"))

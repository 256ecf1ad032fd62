"""Clean a document table and encode what is left as training data.

``run`` applies the stages in order.  Each stage works on everything its predecessor kept,
which was written to the shared folder, so a stage that fails is repeated alone.

The first stage numbers the rows, and later ones decide on rows by that number: a
``doc_id`` may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm import decontamination, exact_dedup, ngram_join, toxicity, word_bpe
from ripple.llm.tables import read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    documents = read_table(spark, tables_dir, "documents")
    return toxicity.drop_toxic(_numbered(docs), toxicity.fit_toxicity(documents, labels))


def drop_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of each set of documents with equal texts."""
    groups = exact_dedup.group_equal_texts(_by_number(docs))
    return _without(docs, groups.where(~F.col("kept")))


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of each group of documents that share most of their shingles."""
    groups = ngram_join.link_similar_documents(_by_number(docs))
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat the benchmark."""
    kept = decontamination.drop_contaminated(_by_number(docs), read_table(spark, tables_dir, "benchmark"))
    return kept.withColumnsRenamed({"doc_id": "row_number", "given_id": "doc_id"}).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    vocabulary = word_bpe.vocabulary_file()
    return word_bpe.decode(word_bpe.encode(docs, vocabulary), vocabulary)


def _numbered(docs: DataFrame) -> DataFrame:
    """Add a unique ``row_number`` in the order of ``doc_id``, with missing ids last."""
    # The place in the input spreads rows without an id, or with the same one, over tasks.
    placed = docs.withColumn("place", F.monotonically_increasing_id())
    return placed.orderBy(F.asc_nulls_last("doc_id"), "place").drop("place").withColumn(
        "row_number", F.monotonically_increasing_id())


def _by_number(docs: DataFrame) -> DataFrame:
    """``docs`` with the row number as ``doc_id``."""
    return docs.withColumnsRenamed({"doc_id": "given_id"}).withColumnsRenamed({"row_number": "doc_id"})


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    numbers = dropped.select(F.col("doc_id").alias("row_number"))
    return docs.join(numbers, "row_number", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal),
    ("ngram_jaccard_join", drop_similar),
    ("decontamination", drop_contaminated),
    ("word_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs

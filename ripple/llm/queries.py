"""The corpus operators applied to the tables of a folder.

Each function reads its whole table, applies one operator and reduces the operator's texts
and lists to digests, so that results of any size can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    near_duplicates,
    ngram_join,
    phrase_mining,
    quality,
    substring_dedup,
    toxicity,
    url_filter,
    word_bpe,
)
from ripple.llm.tables import in_fold, read_table

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that several documents share, dropped from all but the first of them."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact_dedup.group_equal_texts(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host and path, the rule that decides on it, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat an earlier document, removed word by word."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.link_similar_documents(
        read_table(spark, tables_dir, "documents"), length=3, percent=90)


def encoded_texts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's token ids, and the text that they decode to."""
    vocabulary = word_bpe.vocabulary_file(tokenizer_file)
    encoded = word_bpe.encode(read_table(spark, tables_dir, "documents"), vocabulary)
    return word_bpe.decode(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select(
        "doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return _predictions(scored, held_out)


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select(
        "doc_id", F.col("quality").alias("label"))
    return _predictions(quality.score_quality(docs, quality.fit_quality(docs, labels)), held_out)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    predicted = language_id.predict_language(docs, language_id.fit_language(docs, labels))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrase_mining.mine_phrases(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.find_near_duplicates(read_table(spark, tables_dir, "documents"), length=4)

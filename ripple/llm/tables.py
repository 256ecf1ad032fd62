"""Corpus tables, and intermediate tables in the shared folder."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.session import work_path
from ripple.sources.fs import delete
from ripple.sources.tables import table_path

# Documents that each label has in a training sample at least, if there are as many.
LEAST_OF_LABEL = 50
# Removes a query's shuffle files when it ends, not when its plan is garbage collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps read the files instead of repeating the work, also after the loss of
    an executor.  What was shuffled for them leaves the disk at once.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the key's text leaves the remainder ``fold``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def training_texts(docs: DataFrame, labels: DataFrame, limit: int) -> pd.DataFrame:
    """About ``limit`` texts with their labels, for fitting a small model on the driver.

    ``labels`` has ``doc_id`` and ``label``; rows with a null are ignored.  A rare label gets
    a larger share, beyond the limit, so that it can be learned from a table of any size.
    The choice depends on the ids and labels alone, so it is the same in each run.
    """
    labels = labels.select("doc_id", "label").dropna()
    share = min(1.0, limit / max(labels.count(), 1))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    part = F.greatest(F.lit(share), LEAST_OF_LABEL / F.col("size"))
    chosen = labels.join(F.broadcast(sizes), "label").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < part * (1 << 30)).select("doc_id", "label")
    # The shares hold the chosen ids to about `limit` rows and a few for each rare label.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
    return rows.toPandas().fillna({"text": ""}).sort_values("doc_id", ignore_index=True)


class Versions:
    """An intermediate table of which only the latest version is kept.

    Iterative jobs write a version per step; the one before goes once the next is written.
    """

    def __init__(self, name: str):
        self.name = name
        self.folder: str | None = None

    def save(self, df: DataFrame) -> DataFrame:
        before, self.folder = self.folder, work_path(df.sparkSession, self.name)
        df.write.parquet(self.folder)
        if before:
            delete(df.sparkSession, before)
        return df.sparkSession.read.schema(df.schema).parquet(self.folder)

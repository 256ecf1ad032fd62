"""Readers for the landed tables, always with an explicit schema.

A *tables folder* holds one Parquet dataset per table (``tweets.parquet``,
``tweet_lines.parquet`` ...).  Statuses are nested as collected; the text
files of earlier runs (rankings, graphs, score snapshots, watchlists) are
landed as *line tables* of ``(file_name, line_no, value)``.  Text files that
were not landed can be turned into the same shape with :func:`read_text_lines`.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple import schemas
from ripple.operators.common import group_row_number


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_tweets(spark: SparkSession, tables_dir: str, name: str = "tweets") -> DataFrame:
    """The nested status table."""
    return spark.read.schema(schemas.TWEET).parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed line table ``(file_name, line_no, value)``."""
    return spark.read.schema(schemas.LINE).parquet(table_path(tables_dir, name))


def read_text_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read plain text files under ``root`` into the line-table shape.

    ``file_name`` is the path relative to ``root``; ``line_no`` is the 1-based
    line number within the file.  Line numbers come from the split offset of
    each file block and the row order within it; numbering sorts the lines
    once, and a large file is numbered by many tasks, not one.
    """
    root = root.rstrip("/")
    local_root = "/" + (urlparse(root).path or root).lstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(root)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_file_block"),
            F.monotonically_increasing_id().alias("_row_in_split"),
        )
    )
    relative = F.regexp_replace(F.col("_path"), "^.*?" + _escape(local_root) + "/", "")
    numbered = group_row_number(
        raw, ["_path"], [F.col("_file_block"), F.col("_row_in_split")], "line_no"
    )
    return numbered.select(
        relative.alias("file_name"), F.col("line_no").cast("bigint"), "value"
    )


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)

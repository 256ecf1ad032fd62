"""Streaming jobs run over a tables folder until the current input is consumed.

Each function starts its Structured Streaming query with an
``availableNow`` trigger (process everything present, in micro-batches,
then stop), waits for it, and returns the resulting table.  The same
``run_*`` queries in :mod:`ripple.streaming.jobs` run continuously when
started without that trigger.  Checkpoints and outputs go under a fresh folder
in the shared checkpoint folder unless ``root`` is given; a second call with
the same ``root`` resumes where the first stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripple.session import work_path
from ripple.streaming import jobs as S

# Files per micro-batch when reading a table as a stream: enough to keep a cluster busy.
FILES_PER_BATCH = 1000


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return (root or work_path(spark, name)).rstrip("/")


def stream_tweet_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Continuously parse collector lines, landing valid statuses and quarantining the rest."""
    root = _root(spark, root, "stream_ingest")
    lines = S.stream_table(spark, tables_dir, "tweet_lines", S.LINE_SCHEMA, FILES_PER_BATCH)
    S.run_tweet_ingest(lines, f"{root}/tweets", f"{root}/quarantine", f"{root}/checkpoint") \
        .awaitTermination()
    return S.ingested_table(spark, f"{root}/tweets")


def stream_max_per_tweet(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each original's highest counter and sighting count, kept current as statuses stream in."""
    root = _root(spark, root, "stream_maxima")
    tweets = S.stream_table(spark, tables_dir, "tweets", S.TWEET_SCHEMA, FILES_PER_BATCH)
    S.run_max_per_tweet(tweets, f"{root}/maxima", f"{root}/checkpoint").awaitTermination()
    return S.max_per_tweet_table(spark, f"{root}/maxima")


def stream_top_influencers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The top-20 ranking refreshed after every batch; returns the latest one."""
    root = _root(spark, root, "stream_ranking")
    tweets = S.stream_table(spark, tables_dir, "tweets", S.TWEET_SCHEMA, FILES_PER_BATCH)
    S.run_top_influencers(tweets, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return S.latest_ranking(spark, f"{root}/out")


def stream_edges(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Distinct retweet edges with their first collection time, accumulated from a stream."""
    root = _root(spark, root, "stream_edges")
    tweets = S.stream_table(spark, tables_dir, "tweets", S.TWEET_SCHEMA, FILES_PER_BATCH)
    S.run_edges(tweets, f"{root}/edges", f"{root}/checkpoint").awaitTermination()
    return S.edges_table(spark, f"{root}/edges")


def stream_late_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows collected more than a day after posting (or undated), routed to a quarantine."""
    root = _root(spark, root, "stream_late")
    tweets = S.stream_table(spark, tables_dir, "tweets", S.TWEET_SCHEMA, FILES_PER_BATCH)
    S.run_late_quarantine(tweets, f"{root}/main", f"{root}/quarantine", f"{root}/checkpoint") \
        .awaitTermination()
    return S.quarantine_table(spark, f"{root}/quarantine")

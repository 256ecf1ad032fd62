"""Approximate reports for very large archives.

They trade a bounded error for one pass with small, mergeable per-task state:
HyperLogLog++ sketches for distinct counts and Greenwald-Khanna summaries for
percentiles, both partially aggregated before the shuffle, so a hot author
costs one small sketch per task rather than a set of all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.timeparse import status_time, utc_date
from ripple.operators import ranking as R
from ripple.operators.common import cut_lineage
from ripple.operators.retweets import author, is_retweet, retweet_observations, retweeter, rt
from ripple.sources.tables import read_tweets

# Relative standard deviation of the distinct-count sketches: about 1%, which
# keeps estimates within a few percent and small counts nearly exact.
DISTINCT_RSD = 0.01
# Size of the sketches per author, as a power of two.  They start as short lists, so most
# authors cost a few bytes and have an exact count.
SKETCH_BITS = 12
# Accuracy of the percentile summaries: rank error about 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_retweeter_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct retweeters per author."""
    rows = read_tweets(spark, tables_dir).where(is_retweet() & author().isNotNull())
    return rows.groupBy(author().alias("screen_name")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(retweeter(), SKETCH_BITS)), F.lit(0))
        .cast("double").alias("retweeters_estimate")
    )


def approx_top_retweeted_authors(spark: SparkSession, tables_dir: str,
                                 min_share: float = 0.01) -> DataFrame:
    """Authors receiving at least ``min_share`` of all retweet rows, in one pass.

    Counts per author are partial aggregates (one small map per task).  The
    per-author counts are materialised once in the checkpoint folder, so the
    total ``R`` is summed from them without a second scan of the statuses.
    """
    rows = read_tweets(spark, tables_dir).where(is_retweet() & author().isNotNull())
    counts = cut_lineage(
        rows.groupBy(author().alias("screen_name")).agg(F.count("*").alias("rows_estimate"))
    )
    total = counts.agg(F.sum("rows_estimate")).first()[0] or 0
    return counts.where(F.col("rows_estimate") >= F.lit(min_share * total)).select(
        "screen_name",
        "rows_estimate",
        (F.col("rows_estimate") / F.lit(float(total))).alias("share"),
    )


def approx_counter_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each author's per-original peak counters."""
    per_tweet = R.max_retweets_per_tweet(retweet_observations(read_tweets(spark, tables_dir)))
    return per_tweet.groupBy("screen_name").agg(
        F.count("*").alias("originals"),
        F.percentile_approx("retweets", 0.5, PERCENTILE_ACCURACY).cast("bigint").alias("p50"),
        F.percentile_approx("retweets", 0.9, PERCENTILE_ACCURACY).cast("bigint").alias("p90"),
    )


def approx_distinct_originals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct originals retweeted per posting day, with the exact row count."""
    tweets = read_tweets(spark, tables_dir)
    posted = status_time("created_at")
    rows = tweets.where(is_retweet() & rt()["id"].isNotNull() & posted.isNotNull())
    return rows.groupBy(utc_date(posted).alias("day")).agg(
        F.approx_count_distinct(rt()["id"], DISTINCT_RSD).cast("double").alias("originals_estimate"),
        F.count("*").alias("rows"),
    )

"""Incremental jobs: keep per-tweet maxima, the adjacency table and the ranking current.

Each job lands its daily batches once (one distributed pass over the status
table, pre-aggregated per day and key) and then merges the days in order
into a persistent keyed table under its root folder.  A stopped run resumes
with the first unmerged day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.functions.timeparse import utc_date
from ripple.operators import incremental as INC
from ripple.operators import ranking as R
from ripple.operators.retweets import author, counted_rows, rt
from ripple.session import work_path
from ripple.sources.tables import read_tweets
from ripple.sources.writers import write_ranking

MAXIMA_KEY = ["screen_name", "tweet_id"]


def daily_tweet_maxima(tweets: DataFrame) -> DataFrame:
    """Per collection day and original: highest counter, first and last collection time."""
    rows = counted_rows(tweets)
    return rows.groupBy(
        utc_date("collected_at").cast("string").alias(INC.DAY),
        author().alias("screen_name"),
        rt()["id"].alias("tweet_id"),
    ).agg(
        F.max(rt()["retweet_count"]).alias("max_retweets"),
        F.min("collected_at").alias("first_collected"),
        F.max("collected_at").alias("last_collected"),
    )


def merge_maxima(state: DataFrame | None, batch: DataFrame, day: str | None = None) -> DataFrame:
    """Upsert a day's maxima: new keys inserted, existing keys keep max/min/max."""
    cols = [*MAXIMA_KEY, "max_retweets", "first_collected", "last_collected"]
    both = batch.select(*cols) if state is None else state.select(*cols).unionByName(
        batch.select(*cols)
    )
    return both.groupBy(*MAXIMA_KEY).agg(
        F.max("max_retweets").alias("max_retweets"),
        F.min("first_collected").alias("first_collected"),
        F.max("last_collected").alias("last_collected"),
    )


def upsert_tweet_maxima(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Maintain each original's highest counter by merging one collection day at a time."""
    root = root or work_path(spark, "tweet_maxima")
    days = INC.land_batches(daily_tweet_maxima(read_tweets(spark, tables_dir)), root)
    state = INC.merge_by_day(spark, root, days, merge_maxima)
    if state is None:
        return spark.createDataFrame([], _MAXIMA_SCHEMA)
    return state.select(*MAXIMA_KEY, "max_retweets", "first_collected", "last_collected")


_MAXIMA_SCHEMA = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("max_retweets", T.LongType()),
        T.StructField("first_collected", T.TimestampType()),
        T.StructField("last_collected", T.TimestampType()),
    ]
)

UPSERT_TWEET_MAXIMA_SQL = """
SELECT retweeted_status.user.screen_name AS screen_name, retweeted_status.id AS tweet_id,
       max(retweeted_status.retweet_count) AS max_retweets,
       min(collected_at) AS first_collected, max(collected_at) AS last_collected
FROM tweets
WHERE retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
  AND retweeted_status.retweet_count IS NOT NULL AND retweeted_status.user.screen_name IS NOT NULL
GROUP BY 1, 2
"""


# ----------------------------------------------------------------- adjacency


def daily_edges(tweets: DataFrame) -> DataFrame:
    """Distinct retweet edges per collection day."""
    return (
        tweets.where(F.col("retweeted_status").isNotNull())
        .select(
            utc_date("collected_at").cast("string").alias(INC.DAY),
            F.col("user.screen_name").alias("src"),
            author().alias("dst"),
        )
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def merge_edges(state: DataFrame | None, batch: DataFrame, day: str) -> DataFrame:
    """Union a day's edges into the edge state, keeping each edge's first day.

    The state is kept as one row per edge, so a user with very many targets
    is spread over many rows; adjacency lists are built only when read.
    """
    stamped = batch.select("src", "dst", F.to_date(F.lit(day)).alias("first_day"))
    both = stamped if state is None else state.select("src", "dst", "first_day").unionByName(stamped)
    return both.groupBy("src", "dst").agg(F.min("first_day").alias("first_day"))


def adjacency_view(edge_state: DataFrame) -> DataFrame:
    """The edge state as adjacency lists: ``(src, dsts, first_day, edges)``."""
    return edge_state.groupBy("src").agg(
        F.sort_array(F.collect_set("dst")).alias("dsts"),
        F.min("first_day").alias("first_day"),
    ).select("src", "dsts", "first_day", F.size("dsts").alias("edges"))


def upsert_adjacency(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the retweet graph's adjacency table by merging each collection day's edges."""
    root = root or work_path(spark, "adjacency")
    days = INC.land_batches(daily_edges(read_tweets(spark, tables_dir)), root)
    state = INC.merge_by_day(spark, root, days, merge_edges)
    if state is None:
        return spark.createDataFrame([], "src string, dsts array<string>, first_day date, edges int")
    return adjacency_view(state)


UPSERT_ADJACENCY_SQL = """
WITH e AS (
  SELECT "user".screen_name AS src, retweeted_status.user.screen_name AS dst,
         min(CAST(collected_at AS DATE)) AS first_day
  FROM tweets
  WHERE retweeted_status IS NOT NULL AND "user".screen_name IS NOT NULL
    AND retweeted_status.user.screen_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT src, list_sort(list(dst)) AS dsts, min(first_day) AS first_day, CAST(count(*) AS INTEGER) AS edges
FROM e GROUP BY src
"""


# ------------------------------------------------------- published rankings


def incremental_daily_ranking(spark: SparkSession, tables_dir: str, root: str | None = None,
                              k: int = R.DEFAULT_K) -> DataFrame:
    """Publish the top ``k`` after each collection day from stored per-tweet maxima.

    Each day's ranking is written as ``screen_name<TAB>total`` lines under
    ``rankings/day=<D>`` and as rows of the ``published`` table.  A day counts even
    if none of its rows do: its ranking is that of the day before.
    """
    root = root or work_path(spark, "daily_ranking")
    tweets = read_tweets(spark, tables_dir)
    INC.land_batches(daily_tweet_maxima(tweets), root)
    dates = tweets.select(utc_date("collected_at").cast("string").alias(INC.DAY)).dropna().distinct()
    days = sorted(row[0] for row in dates.collect())

    def publish(day: str, state: DataFrame) -> None:
        per_tweet = state.select("screen_name", "tweet_id", F.col("max_retweets").alias("retweets"))
        top = R.ranked_top_k(R.total_retweets_per_user(per_tweet), R.by_total(), k).select(
            F.col("rank").cast("int"), "screen_name", "total_retweets"
        ).persist()
        try:
            # Both outputs come from the same k rows, computed once.
            write_ranking(top, f"{root}/rankings/{INC.DAY}={day}")
            top.withColumn("batch_day", F.to_date(F.lit(day))).write.mode("overwrite").parquet(
                f"{root}/published/{INC.DAY}={day}"
            )
        finally:
            top.unpersist()

    if INC.merge_by_day(spark, root, days, merge_maxima, on_merged=publish) is None:
        return spark.createDataFrame(
            [], "batch_day date, rank int, screen_name string, total_retweets bigint"
        )
    return spark.read.parquet(f"{root}/published").select(
        "batch_day", "rank", "screen_name", "total_retweets"
    )


INCREMENTAL_DAILY_RANKING_SQL = """
WITH c AS (
  SELECT CAST(collected_at AS DATE) AS d, retweeted_status.user.screen_name AS screen_name,
         retweeted_status.id AS tweet_id, retweeted_status.retweet_count AS rc
  FROM tweets
  WHERE retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
    AND retweeted_status.retweet_count IS NOT NULL AND retweeted_status.user.screen_name IS NOT NULL
), days AS (SELECT DISTINCT CAST(collected_at AS DATE) AS d FROM tweets),
upto AS (SELECT days.d AS batch_day, c.screen_name, c.tweet_id, max(c.rc) AS m
         FROM days JOIN c ON c.d <= days.d GROUP BY 1, 2, 3),
tot AS (SELECT batch_day, screen_name, CAST(sum(m) AS BIGINT) AS total_retweets FROM upto GROUP BY 1, 2),
ranked AS (
  SELECT batch_day, CAST(row_number() OVER (PARTITION BY batch_day
                           ORDER BY total_retweets DESC, screen_name) AS INTEGER) AS rank,
         screen_name, total_retweets FROM tot
)
SELECT * FROM ranked WHERE rank <= 20
"""

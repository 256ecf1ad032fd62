"""Rankings over time: running totals per day and the daily standing.

An author's total *as of* a day is the ranking total over sightings posted on
or before that day.  Rather than recomputing the ranking once per day, each
original's running maximum is turned into per-day *increments*: the amount
by which its maximum grew that day.  Summing increments per author and day and
taking a running sum gives every author's total at every day they were
retweeted, with a few rows per original and per author instead of a copy of
the data per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.functions.timeparse import status_time, utc_date
from ripple.operators import ranking as R
from ripple.operators.retweets import author, counted_rows, rt
from ripple.plans.ranking_jobs import STATUS_TIME_SQL
from ripple.sources.tables import read_tweets


def dated_observations(tweets: DataFrame) -> DataFrame:
    """Counted sightings with the UTC posting day; rows without a parseable time drop."""
    posted = status_time("created_at")
    return counted_rows(tweets).where(posted.isNotNull()).select(
        utc_date(posted).alias("day"),
        author().alias("screen_name"),
        rt()["id"].alias("tweet_id"),
        rt()["retweet_count"].alias("retweet_count"),
    )


def author_day_totals(obs: DataFrame) -> DataFrame:
    """``(day, screen_name, total_to_date, day_rows)`` for each day an author was retweeted."""
    per_day = obs.groupBy("screen_name", "tweet_id", "day").agg(
        F.max("retweet_count").alias("m"), F.count("*").alias("rows")
    )
    by_tweet = Window.partitionBy("screen_name", "tweet_id").orderBy("day")
    running = per_day.withColumn(
        "running", F.max("m").over(by_tweet.rowsBetween(Window.unboundedPreceding, 0))
    )
    previous = F.lag("running").over(by_tweet)
    increments = running.select(
        "screen_name",
        "day",
        "rows",
        F.when(previous.isNull(), F.col("running"))
        .otherwise(F.col("running") - previous)
        .alias("inc"),
    )
    per_author_day = increments.groupBy("screen_name", "day").agg(
        F.sum("inc").alias("inc"), F.sum("rows").cast("bigint").alias("day_rows")
    )
    by_author = Window.partitionBy("screen_name").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return per_author_day.select(
        "day",
        "screen_name",
        F.sum("inc").over(by_author).cast("bigint").alias("total_to_date"),
        "day_rows",
    )


def daily_author_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's running retweet total at the end of every day they were retweeted."""
    return author_day_totals(dated_observations(read_tweets(spark, tables_dir)))


def daily_standings(totals: DataFrame, k: int = R.DEFAULT_K) -> DataFrame:
    """The top ``k`` by running total for every calendar date in the range.

    An author's total holds from the day it was reached until their next
    listed day.  Each author row is spread over the dates it holds, but
    before any shuffle it is compared with a per-date lower bound for the
    ``k``-th total (the ``k``-th largest total among authors who changed that
    day), and each task keeps only its ``k`` best rows per date.
    """
    last = totals.agg(F.max("day")).first()[0]
    if last is None:
        return totals.select(
            "day", F.lit(None).cast("int").alias("rank"), "screen_name", "total_to_date"
        ).limit(0)
    by_author = Window.partitionBy("screen_name").orderBy("day")
    spans = totals.select(
        "screen_name",
        "total_to_date",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(by_author), 1), F.lit(last)).alias("until"),
    )
    changed = R.top_k_per_group(totals, ["day"], R.by_total("total_to_date"), k, "_pos")
    floor = changed.groupBy("day").agg(
        F.min("total_to_date").alias("floor"), F.count("*").alias("_n")
    ).select(F.col("day").alias("date"), F.when(F.col("_n") >= k, F.col("floor")).alias("floor"))
    spread = spans.select(
        "screen_name",
        "total_to_date",
        F.explode(F.sequence("day", "until")).alias("date"),
    )
    kept = spread.join(F.broadcast(floor), "date", "left").where(
        F.col("floor").isNull() | (F.col("total_to_date") >= F.col("floor"))
    )
    return R.top_k_per_group(kept, ["date"], R.by_total("total_to_date"), k, "rank").select(
        F.col("date").alias("day"), F.col("rank").cast("int"), "screen_name", "total_to_date"
    )


def rank_movement_daily(spark: SparkSession, tables_dir: str, k: int = R.DEFAULT_K) -> DataFrame:
    """The daily top ``k`` by running total with each author's rank the day before."""
    totals = author_day_totals(dated_observations(read_tweets(spark, tables_dir)))
    standings = daily_standings(totals, k)
    previous = standings.select(
        F.date_add("day", 1).alias("day"),
        "screen_name",
        F.col("rank").alias("previous_rank"),
    )
    return standings.join(previous, ["day", "screen_name"], "left").select(
        "day", "rank", "screen_name", "total_to_date", "previous_rank"
    )


_DATED_SQL = """
SELECT CAST({posted} AS DATE) AS day, retweeted_status.user.screen_name AS screen_name,
       retweeted_status.id AS tweet_id, retweeted_status.retweet_count AS c
FROM tweets
WHERE retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
  AND retweeted_status.retweet_count IS NOT NULL AND retweeted_status.user.screen_name IS NOT NULL
  AND {posted} IS NOT NULL
""".replace("{posted}", STATUS_TIME_SQL.format(c="created_at"))

DAILY_AUTHOR_TOTALS_SQL = f"""
WITH o AS ({_DATED_SQL}),
ad AS (SELECT day, screen_name, count(*) AS day_rows FROM o GROUP BY 1, 2),
upto AS (
  SELECT ad.day, ad.screen_name, o.tweet_id, max(o.c) AS m
  FROM ad JOIN o ON o.screen_name = ad.screen_name AND o.day <= ad.day
  GROUP BY 1, 2, 3
)
SELECT ad.day, ad.screen_name, CAST(sum(m) AS BIGINT) AS total_to_date, ad.day_rows
FROM ad JOIN upto USING (day, screen_name) GROUP BY ad.day, ad.screen_name, ad.day_rows
"""

RANK_MOVEMENT_DAILY_SQL = f"""
WITH o AS ({_DATED_SQL}),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
upto AS (
  SELECT cal.day, o.screen_name, o.tweet_id, max(o.c) AS m
  FROM cal JOIN o ON o.day <= cal.day GROUP BY 1, 2, 3
),
tot AS (SELECT day, screen_name, CAST(sum(m) AS BIGINT) AS total_to_date FROM upto GROUP BY 1, 2),
ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY total_to_date DESC, screen_name)
                   AS INTEGER) AS rank, screen_name, total_to_date
  FROM tot
), top AS (SELECT * FROM ranked WHERE rank <= 20)
SELECT t.day, t.rank, t.screen_name, t.total_to_date, p.rank AS previous_rank
FROM top t LEFT JOIN top p ON p.screen_name = t.screen_name AND p.day = t.day - INTERVAL 1 DAY
"""

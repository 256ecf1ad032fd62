"""Accounts and their statuses over time: earlier names, and statuses withdrawn by their authors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.functions.timeparse import utc_hour
from ripple.operators.common import written
from ripple.operators.retweets import author, retweeter, rt
from ripple.session import work_path
from ripple.sources.status_json import is_json, whole_object
from ripple.sources.tables import read_lines, read_tweets


def name_sightings(tweets: DataFrame) -> DataFrame:
    """Every account id seen with a name, as poster or original author: (``user_id``, ``screen_name``, ``seen_at``)."""
    poster = F.struct(F.col("user.id").alias("user_id"), retweeter().alias("screen_name"))
    original = F.struct(rt()["user"]["id"].alias("user_id"), author().alias("screen_name"))
    return tweets.select(F.explode(F.array(poster, original)).alias("seen"), F.col("collected_at").alias("seen_at")).select(
        "seen.*", "seen_at").dropna()


def _name_changes(sightings: DataFrame, *keys: str | Column) -> DataFrame:
    """The sightings, in time order within ``keys``, that show another name than the one before."""
    before = F.lag("screen_name").over(Window.partitionBy(*keys).orderBy("seen_at"))
    return sightings.withColumn("before", before).where(
        F.col("before").isNull() | (F.col("before") != F.col("screen_name"))).drop("before")


def name_versions(sightings: DataFrame) -> DataFrame:
    """Turn sightings into one row per account and period in which it kept one name.

    Of several names at one instant the smallest counts.  An account that is seen all the
    time is first reduced hour by hour, so that only its changes and one sighting per hour
    are put in order in one task.
    """
    instants = sightings.groupBy("user_id", "seen_at").agg(F.min("screen_name").alias("screen_name"))
    changes = _name_changes(_name_changes(instants, "user_id", utc_hour("seen_at")), "user_id")
    in_order = Window.partitionBy("user_id").orderBy("seen_at")
    return changes.select(
        "user_id", F.row_number().over(in_order).alias("version"), "screen_name",
        F.col("seen_at").alias("valid_from"), F.lead("seen_at").over(in_order).alias("valid_to"))


def account_history_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write and return each account's history of screen names, with the time each was valid."""
    output = output or work_path(spark, "account_history")
    name_versions(name_sightings(read_tweets(spark, tables_dir))).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


ACCOUNT_HISTORY_SQL = """
WITH s AS (
  SELECT "user".id AS user_id, "user".screen_name AS screen_name, collected_at FROM tweets
  UNION ALL
  SELECT retweeted_status.user.id, retweeted_status.user.screen_name, collected_at FROM tweets
),
i AS (SELECT user_id, collected_at AS seen_at, min(screen_name) AS screen_name FROM s
      WHERE user_id IS NOT NULL AND screen_name IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, lag(screen_name) OVER (PARTITION BY user_id ORDER BY seen_at) AS before FROM i)
SELECT user_id, row_number() OVER w AS version, screen_name, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to
FROM c WHERE before IS DISTINCT FROM screen_name
WINDOW w AS (PARTITION BY user_id ORDER BY seen_at)
"""


def deleted_ids(lines: DataFrame) -> DataFrame:
    """The distinct status ids (``deleted``) that deletion notices among the collector's lines name.

    A notice is one complete JSON object with a 64-bit integer at ``delete.status.id``.
    """
    notice = whole_object(F.col("value"), "struct<delete: struct<status: struct<id: variant>>>")
    named = notice["delete"]["status"]["id"]
    return lines.where(F.col("value").contains("delete") | F.col("value").contains("\\u")).select(
        named.alias("id")).where(is_json(F.col("id"), "BIGINT")).select(
        F.col("id").cast("bigint").alias("deleted")).distinct()


def purge_deleted(tweets: DataFrame, deleted: DataFrame, output: str) -> None:
    """Write the statuses that no deletion names to ``output/statuses`` and an account of the rest to ``output/audit``.

    A deleted original takes its retweets with it.  The audit has every deleted id with the
    number of rows it removed, and nothing of their content; a retweet that was itself
    deleted counts for its own id.
    """
    own, original = deleted.withColumnRenamed("deleted", "own"), deleted.withColumnRenamed("deleted", "original")
    remaining = tweets.join(own, tweets["id"] == own["own"], "left_anti").join(
        original, rt()["id"] == original["original"], "left_anti")
    remaining.write.mode("overwrite").parquet(f"{output}/statuses")
    # Reads the two id columns only.
    ids = tweets.select("id", rt()["id"].alias("rt_id"))
    matched = ids.join(own, ids["id"] == own["own"], "left").join(original, ids["rt_id"] == original["original"], "left")
    removed = matched.groupBy(F.coalesce("own", "original").alias("deleted")).agg(F.count("*").alias("rows"))
    deleted.join(removed, "deleted", "left").select(
        F.col("deleted").alias("id"), F.coalesce("rows", F.lit(0)).alias("removed_rows")
    ).write.mode("overwrite").parquet(f"{output}/audit")


def deletion_purge_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Honour the deletion notices in the collector's inbox; return the statuses that remain."""
    output = output or work_path(spark, "deletion_purge")
    # Written first, so that the planner knows whether the ids are few enough to broadcast.
    deleted = written(deleted_ids(read_lines(spark, tables_dir, "tweet_lines")), "deleted_ids")
    purge_deleted(read_tweets(spark, tables_dir), deleted, output)
    return spark.read.parquet(f"{output}/statuses").select(
        "id", rt()["id"].alias("original_id"), retweeter().alias("screen_name"), "collected_at", "source_file")


DELETION_PURGE_SQL = """
WITH notices AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(value, '$.delete.status.id') AS BIGINT) END AS id
  FROM tweet_lines
),
d AS (SELECT DISTINCT id FROM notices WHERE id IS NOT NULL)
SELECT id, retweeted_status.id AS original_id, "user".screen_name AS screen_name, collected_at, source_file
FROM tweets
WHERE id NOT IN (SELECT id FROM d)
  AND (retweeted_status.id IS NULL OR retweeted_status.id NOT IN (SELECT id FROM d))
"""

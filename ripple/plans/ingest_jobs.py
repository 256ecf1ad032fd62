"""Landing jobs: raw collector lines to statuses, current versions, observations.

Writes are idempotent by design: each output is partitioned by the batch it
came from (an ingest batch name, a collection day) and written with dynamic
partition overwrite, so rerunning a batch after a stop replaces exactly that
batch and adds nothing twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ripple import schemas
from ripple.functions.timeparse import status_time, utc_date
from ripple.operators.retweets import author, counted_rows, retweeter, rt
from ripple.plans.ranking_jobs import STATUS_TIME_SQL
from ripple.session import work_path
from ripple.sources import status_json as SJ
from ripple.sources.tables import read_lines, read_tweets

_log = logging.getLogger(__name__)

BATCH_COLUMN = "ingest_batch"


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def ingest_lines(lines: DataFrame, table: str, quarantine: str, batch: str) -> dict:
    """Parse ``lines`` and land them as batch ``batch``.

    Accepted statuses are appended as nested records to the Parquet table at
    ``table``; rejected lines go to ``quarantine`` with their raw value and a
    reason.  Both are partitioned by ``ingest_batch``; rerunning a batch
    replaces it.  Returns the accepted and rejected counts.
    """
    parsed = SJ.parse_status_lines(lines).withColumn(BATCH_COLUMN, F.lit(batch))
    # Each output parses the lines again, the second one only as far as the reason needs.
    # That is cheaper than keeping all raw texts, and the writes count their own rows.
    accepted, rejected = Observation(), Observation()
    _overwrite_partitions(
        parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "status.*", BATCH_COLUMN)
        .observe(accepted, F.count("*").alias("lines")), table, BATCH_COLUMN)
    _overwrite_partitions(
        parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason", BATCH_COLUMN)
        .observe(rejected, F.count("*").alias("lines")), quarantine, BATCH_COLUMN)
    result = {"accepted": accepted.get["lines"], "rejected": rejected.get["lines"]}
    _log.info("ingested batch %s: %s", batch, result)
    return result


def tweet_ingest_job(spark: SparkSession, tables_dir: str, table: str | None = None,
                     quarantine: str | None = None, batch: str = "tweet_lines") -> DataFrame:
    """Parse the collector's raw JSON lines, land valid statuses, quarantine the rest.

    Returns the accepted statuses of the batch in flat form, read back from
    the landed table.
    """
    base = work_path(spark, "tweet_ingest") if not (table and quarantine) else None
    table = table or f"{base}/tweets"
    quarantine = quarantine or f"{base}/quarantine"
    ingest_lines(read_lines(spark, tables_dir, "tweet_lines"), table, quarantine, batch)
    schema = f"{SJ.LANDED_SCHEMA}, {BATCH_COLUMN} string"
    landed = spark.read.schema(schema).parquet(table).where(F.col(BATCH_COLUMN) == batch)
    return SJ.flat_statuses(landed)


def tweet_dedupe(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One current row per status id: the latest collected version.

    Ties on ``collected_at`` go to the larger outer counter (nulls lowest).
    ``max_by`` keeps a partial aggregate per task, so an id delivered very
    many times is collapsed before the shuffle.
    """
    tweets = read_tweets(spark, tables_dir)
    version = F.struct(
        F.col("collected_at").alias("collected_at"),
        F.col("retweet_count").alias("retweet_count"),
        retweeter().alias("screen_name"),
        rt()["id"].alias("rt_id"),
        rt()["retweet_count"].alias("rt_retweet_count"),
    )
    latest = tweets.groupBy("id").agg(
        F.max_by(version, F.struct("collected_at", "retweet_count")).alias("v"),
        F.count("*").alias("versions"),
    )
    result = latest.select(
        "id",
        F.col("v.collected_at").alias("collected_at"),
        F.col("v.screen_name").alias("screen_name"),
        F.col("v.retweet_count").alias("retweet_count"),
        F.col("v.rt_id").alias("rt_id"),
        F.col("v.rt_retweet_count").alias("rt_retweet_count"),
        "versions",
    )
    output = output or work_path(spark, "tweet_dedupe")
    result.sortWithinPartitions("id").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def observations(tweets: DataFrame) -> DataFrame:
    """Every counted sighting as a flat row with its collection day."""
    rows = counted_rows(tweets).select(
        utc_date("collected_at").alias("collected_day"),
        author().alias("screen_name"),
        rt()["id"].alias("tweet_id"),
        rt()["retweet_count"].alias("retweet_count"),
        retweeter().alias("retweeter"),
        status_time("created_at").alias("posted_at"),
    )
    return rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.OBSERVATION.fields]
    )


def observation_table_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                          days: list | None = None) -> DataFrame:
    """Land counted sightings as a table partitioned by collection day.

    ``days`` restricts the run to some collection days; their partitions
    are replaced and all other days are left as they are.
    """
    obs = observations(read_tweets(spark, tables_dir))
    if days:
        obs = obs.where(F.col("collected_day").isin(list(days)))
    output = output or work_path(spark, "observations")
    _overwrite_partitions(obs, output, "collected_day")
    landed = spark.read.schema(schemas.OBSERVATION).parquet(output)
    if days:
        landed = landed.where(F.col("collected_day").isin(list(days)))
    return landed.select(*[f.name for f in schemas.OBSERVATION.fields])


OBSERVATION_TABLE_SQL = """
SELECT CAST(collected_at AS DATE) AS collected_day,
       retweeted_status.user.screen_name AS screen_name, retweeted_status.id AS tweet_id,
       retweeted_status.retweet_count AS retweet_count, "user".screen_name AS retweeter,
       {posted} AS posted_at
FROM tweets
WHERE retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
  AND retweeted_status.retweet_count IS NOT NULL AND retweeted_status.user.screen_name IS NOT NULL
""".replace("{posted}", STATUS_TIME_SQL.format(c="created_at"))

TWEET_DEDUPE_SQL = """
WITH r AS (
  SELECT id, collected_at, count(*) OVER (PARTITION BY id) AS versions,
         row_number() OVER (PARTITION BY id ORDER BY collected_at DESC,
                            retweet_count DESC NULLS LAST) AS rn
  FROM tweets
)
SELECT id, collected_at, versions FROM r WHERE rn = 1
"""

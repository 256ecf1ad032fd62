"""A small hand-built archive with known answers.

All names, ids and texts below are made up for the tests.  Lines cover: one
tweet seen twice with a rising counter, the same text under a new id, a counter
that falls between sightings, outer and nested counters that differ, a user
without in-links, a user without out-links, a self-retweet, a non-retweet,
truncated JSON and valid JSON that is not a status.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from ripple import schemas
from ripple.sources import status_json as SJ

GOLDEN_LINES = [
    '{"id":1,"created_at":"Mon Jan 01 10:00:00 +0000 2024","user":{"screen_name":"bob"},"retweet_count":3,"retweeted_status":{"id":100,"text":"spark","retweet_count":3,"user":{"screen_name":"ann"}}}',
    '{"id":2,"created_at":"Tue Jan 02 10:00:00 +0000 2024","user":{"screen_name":"cat"},"retweet_count":5,"retweeted_status":{"id":100,"text":"spark","retweet_count":5,"user":{"screen_name":"ann"}}}',
    '{"id":3,"created_at":"Thu Feb 01 10:00:00 +0000 2024","user":{"screen_name":"bob"},"retweet_count":2,"retweeted_status":{"id":101,"text":"spark","retweet_count":2,"user":{"screen_name":"ann"}}}',
    '{"id":4,"created_at":"Fri Feb 02 10:00:00 +0000 2024","user":{"screen_name":"ann"},"retweet_count":6,"retweeted_status":{"id":200,"text":"graphs","retweet_count":6,"user":{"screen_name":"bob"}}}',
    '{"id":5,"created_at":"Sat Feb 03 10:00:00 +0000 2024","user":{"screen_name":"cat"},"retweet_count":4,"retweeted_status":{"id":200,"text":"graphs","retweet_count":4,"user":{"screen_name":"bob"}}}',
    '{"id":6,"created_at":"Sun Feb 04 10:00:00 +0000 2024","user":{"screen_name":"dan"},"retweet_count":0,"retweeted_status":{"id":300,"text":"joins","retweet_count":1,"user":{"screen_name":"cat"}}}',
    '{"id":7,"created_at":"Mon Feb 05 10:00:00 +0000 2024","user":{"screen_name":"ann"},"retweet_count":1,"retweeted_status":{"id":400,"text":"sorts","retweet_count":1,"user":{"screen_name":"eve"}}}',
    '{"id":8,"created_at":"Tue Feb 06 10:00:00 +0000 2024","user":{"screen_name":"bob"},"retweet_count":6,"retweeted_status":{"id":200,"text":"graphs","retweet_count":6,"user":{"screen_name":"bob"}}}',
    '{"id":9,"created_at":"Wed Feb 07 10:00:00 +0000 2024","user":{"screen_name":"fay"},"retweet_count":0}',
    '{"id":10,"user":{"screen_name":',
    '{"delete":{"status":{"id":1}}}',
]


def golden_lines(spark: SparkSession) -> DataFrame:
    rows = [("inbox/a.json", i + 1, v) for i, v in enumerate(GOLDEN_LINES)]
    return spark.createDataFrame(rows, schemas.LINE)


def golden_tweets(spark: SparkSession) -> DataFrame:
    """The accepted golden statuses in the nested tweets-table shape."""
    parsed = SJ.parse_status_lines(golden_lines(spark))
    statuses = SJ.accepted_statuses(parsed).drop("file_name", "line_no")
    from pyspark.sql import functions as F

    ts = F.to_timestamp(F.lit("2024-03-01 00:00:00"))
    return statuses.withColumn("collected_at", ts).withColumn("source_file", F.lit("a.json")).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TWEET.fields]
    )


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    """Write DataFrames as ``<name>.parquet`` single files into a tables folder."""
    os.makedirs(folder, exist_ok=True)
    for name, df in tables.items():
        df.toPandas().to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)
    return folder


def dumps(obj) -> str:
    return json.dumps(obj, ensure_ascii=False)

"""Streaming jobs over several micro-batches and across a restart equal the batch answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck, spark_rows, tables_dir
from ripple.plans import ingest_jobs as IJ
from ripple.plans import ranking_jobs as RJ
from ripple.streaming import jobs as S


def split_table(src: str, folder: str, parts: int) -> list[str]:
    """Copy a Parquet table into ``parts`` files, in row order."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def odd_tweets_parts(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tweets-parts"))
    split_table(os.path.join(tables_dir("odd"), "tweets.parquet"), folder, 3)
    return folder


def test_max_per_tweet_over_batches(spark, odd_tweets_parts, scratch):
    stream = S.stream_files(spark, odd_tweets_parts, S.TWEET_SCHEMA, max_files_per_trigger=1)
    S.run_max_per_tweet(stream, scratch + "/out", scratch + "/ck").awaitTermination()
    got = S.max_per_tweet_table(spark, scratch + "/out")
    sql = """
    SELECT retweeted_status.user.screen_name AS screen_name, retweeted_status.id AS tweet_id,
           max(retweeted_status.retweet_count) AS max_retweets, count(*) AS sightings
    FROM tweets WHERE retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
      AND retweeted_status.retweet_count IS NOT NULL
      AND retweeted_status.user.screen_name IS NOT NULL
    GROUP BY 1, 2"""
    assert_same(got, duck(tables_dir("odd")), sql)
    assert spark.read.parquet(scratch + "/out").select("batch").distinct().count() == 3


def test_top_influencers_after_a_restart(spark, tmp_path):
    src = os.path.join(tables_dir("odd"), "tweets.parquet")
    staged = str(tmp_path / "staged")
    paths = split_table(src, staged, 3)
    live = str(tmp_path / "live")
    os.makedirs(live)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    # First run sees two files, the second run (same checkpoint) the third one.
    for p in paths[:2]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    S.run_top_influencers(S.stream_files(spark, live, S.TWEET_SCHEMA, 1), out, ck).awaitTermination()
    os.link(paths[2], os.path.join(live, os.path.basename(paths[2])))
    S.run_top_influencers(S.stream_files(spark, live, S.TWEET_SCHEMA, 1), out, ck).awaitTermination()
    got = spark_rows(S.latest_ranking(spark, out))
    want = spark_rows(RJ.top_influencers(spark, tables_dir("odd")))
    assert got == want


def test_edges_and_quarantine(spark, odd_tweets_parts, scratch):
    tweets = S.stream_files(spark, odd_tweets_parts, S.TWEET_SCHEMA, max_files_per_trigger=1)
    S.run_edges(tweets, scratch + "/e", scratch + "/ck1").awaitTermination()
    edges_sql = """
    SELECT "user".screen_name AS src, retweeted_status.user.screen_name AS dst,
           min(collected_at) AS first_collected
    FROM tweets WHERE retweeted_status IS NOT NULL AND "user".screen_name IS NOT NULL
      AND retweeted_status.user.screen_name IS NOT NULL GROUP BY 1, 2"""
    assert_same(S.edges_table(spark, scratch + "/e"), duck(tables_dir("odd")), edges_sql)

    tweets = S.stream_files(spark, odd_tweets_parts, S.TWEET_SCHEMA, max_files_per_trigger=1)
    S.run_late_quarantine(tweets, scratch + "/m", scratch + "/q", scratch + "/ck2").awaitTermination()
    quarantined = S.quarantine_table(spark, scratch + "/q")
    main = spark.read.parquet(scratch + "/m").count()
    total = spark.read.parquet(os.path.join(tables_dir("odd"), "tweets.parquet")).count()
    assert quarantined.count() + main == total
    reasons = {r["reason"] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"late", "unparsed"}


def test_stream_ingest_equals_batch_ingest(spark, tmp_path):
    parts = str(tmp_path / "lines")
    split_table(os.path.join(tables_dir("odd"), "tweet_lines.parquet"), parts, 2)
    root = str(tmp_path / "s")
    lines = S.stream_files(spark, parts, S.LINE_SCHEMA, 1)
    S.run_tweet_ingest(lines, root + "/t", root + "/q", root + "/ck").awaitTermination()
    streamed = spark_rows(S.ingested_table(spark, root + "/t"))
    batch = spark_rows(IJ.tweet_ingest_job(spark, tables_dir("odd"), table=str(tmp_path / "bt"),
                                           quarantine=str(tmp_path / "bq")))
    assert streamed == batch

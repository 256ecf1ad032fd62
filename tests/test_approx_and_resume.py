"""Approximate reports stay within their error bounds; resumed runs equal unbroken ones."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from compare import duck, duck_rows, spark_rows, tables_dir
from ripple.operators import incremental as INC
from ripple.plans import approx_reports as AP
from ripple.plans import incremental_jobs as IJ
from ripple.plans import pagerank_jobs as PJ
from ripple.plans import ranking_jobs as RJ


def test_distinct_retweeters_estimate(spark):
    where = tables_dir("sf0.01")
    exact = dict(duck_rows(duck(where), """
        SELECT retweeted_status.user.screen_name, count(DISTINCT "user".screen_name)
        FROM tweets WHERE retweeted_status IS NOT NULL
          AND retweeted_status.user.screen_name IS NOT NULL GROUP BY 1"""))
    est = {r[0]: r[1] for r in AP.approx_retweeter_reach(spark, where).collect()}
    assert set(est) == set(exact)
    for name, n in exact.items():
        bound = 2 if n <= 100 else 0.15 * n
        assert abs(est[name] - n) <= bound, (name, n, est[name])


def test_heavy_authors(spark):
    where = tables_dir("odd")
    rows = duck_rows(duck(where), """
        SELECT retweeted_status.user.screen_name, count(*) FROM tweets
        WHERE retweeted_status IS NOT NULL AND retweeted_status.user.screen_name IS NOT NULL
        GROUP BY 1""")
    total = sum(c for _, c in rows)
    got = {r["screen_name"]: r for r in AP.approx_top_retweeted_authors(spark, where).collect()}
    for name, c in rows:
        if c >= 0.01 * total:
            assert name in got
        if c < 0.009 * total:
            assert name not in got
        if name in got:
            assert abs(got[name]["rows_estimate"] - c) <= 0.001 * total
            assert math.isclose(got[name]["share"], got[name]["rows_estimate"] / total)


def test_percentiles_fall_near_their_positions(spark):
    where = tables_dir("sf0.01")
    per_tweet = duck_rows(duck(where), """
        SELECT retweeted_status.user.screen_name, max(retweeted_status.retweet_count)
        FROM tweets WHERE retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
          AND retweeted_status.retweet_count IS NOT NULL
          AND retweeted_status.user.screen_name IS NOT NULL
        GROUP BY 1, retweeted_status.id""")
    values = {}
    for name, m in per_tweet:
        values.setdefault(name, []).append(m)
    for r in AP.approx_counter_percentiles(spark, where).collect():
        vals = sorted(values[r["screen_name"]])
        n = len(vals)
        assert r["originals"] == n
        slack = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            window = vals[max(0, target - 1 - slack): target + slack]
            assert got in window


def test_distinct_originals_per_day(spark):
    where = tables_dir("odd")
    got = {r["day"]: (r["originals_estimate"], r["rows"])
           for r in AP.approx_distinct_originals_daily(spark, where).collect()}
    want = dict(((d, (n, rows)) for d, n, rows in spark_rows(
        spark.read.parquet(os.path.join(where, "tweets.parquet"))
        .withColumn("day", F.to_date(F.try_to_timestamp(F.substring("created_at", 5, 64),
                                                        F.lit("MMM dd HH:mm:ss Z yyyy"))))
        .where(F.col("retweeted_status.id").isNotNull() & F.col("day").isNotNull()
               & F.col("created_at").rlike(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} "))
        .groupBy("day").agg(F.count_distinct("retweeted_status.id"), F.count("*")))))
    assert {str(d) for d in got} == set(want)
    for day, (est, rows) in got.items():
        n, exact_rows = want[str(day)]
        assert rows == exact_rows
        assert abs(est - n) <= (2 if n <= 100 else 0.05 * n)


def test_undamped_rounds_resume(spark, scratch):
    where = tables_dir("sf0.001")
    edges = PJ.edges_of(spark, where)
    unbroken = spark_rows(PJ.undamped_rounds_to_files(edges, 3, scratch + "/a"))
    PJ.undamped_rounds_to_files(edges, 1, scratch + "/b")
    resumed = spark_rows(PJ.undamped_rounds_to_files(edges, 3, scratch + "/b"))
    assert resumed == unbroken


def test_daily_merge_resumes_after_a_stop(spark, scratch):
    where = tables_dir("odd")
    root = scratch + "/m"
    batches = IJ.daily_tweet_maxima(spark.read.parquet(os.path.join(where, "tweets.parquet")))
    days = INC.land_batches(batches, root)
    INC.merge_by_day(spark, root, days[: len(days) // 2], IJ.merge_maxima)
    assert INC.merged_days(spark, root) == days[: len(days) // 2]
    got = IJ.upsert_tweet_maxima(spark, where, root=root)
    assert spark_rows(got) == duck_rows(duck(where), IJ.UPSERT_TWEET_MAXIMA_SQL)


def test_last_published_day_equals_the_ranking(spark, scratch):
    where = tables_dir("odd")
    published = IJ.incremental_daily_ranking(spark, where, root=scratch + "/r")
    last = published.agg(F.max("batch_day")).first()[0]
    got = published.where(F.col("batch_day") == last).drop("batch_day")
    assert spark_rows(got) == spark_rows(RJ.top_influencers(spark, where))

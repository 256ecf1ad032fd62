"""Name histories, deletions and forecasts on small made-up archives."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel

from compare import spark_rows
from fixture import golden_tweets
from ripple import schemas
from ripple.plans import account_jobs as AJ
from ripple.plans import forecast_jobs as FJ

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def test_a_name_that_returns_starts_a_new_version(spark):
    seen = [(7, "ann", 0), (7, "ann", 5), (7, "Ann", 10), (7, "ann", 200), (7, "bea", 200), (7, "ann", 900), (8, "cy", 3)]
    rows = [(who, name, START + timedelta(minutes=at)) for who, name, at in seen]
    sightings = spark.createDataFrame(rows + rows[:3], "user_id long, screen_name string, seen_at timestamp")
    found = AJ.name_versions(sightings).orderBy("user_id", "version").collect()
    assert [(r.user_id, r.version, r.screen_name) for r in found] == [
        (7, 1, "ann"), (7, 2, "Ann"), (7, 3, "ann"), (8, 1, "cy")]
    assert found[0].valid_to == found[1].valid_from and found[2].valid_to is None and found[3].valid_to is None


def test_only_whole_notices_with_an_integer_delete(spark):
    values = ['{"delete":{"status":{"id":5,"user_id":1}}}', ' {"delete":{"status":{"id":5}}} ', '{"delete":{"status":{"id":"6"}}}',
              '{"delete":{"status":{"id":7.5}}}', '{"delete":{"status":{"id":8}}', '{"delete":{"status":{"id":9}}} x',
              '{"delete":{"status":{"id":99999999999999999999}}}', '{"delete":10}', '{"delete":null}', '', '[1]',
              '{"\\u0064elete":{"status":{"id":11}}}']
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], schemas.LINE)
    assert sorted(r.deleted for r in AJ.deleted_ids(lines).collect()) == [5, 11]


def test_a_deleted_original_takes_its_retweets_along(spark, scratch):
    tweets = golden_tweets(spark)
    deleted = spark.createDataFrame([(100,), (1,), (9,), (12345,)], "deleted long")
    AJ.purge_deleted(tweets, deleted, scratch)
    left = spark.read.parquet(f"{scratch}/statuses")
    assert left.schema.names == tweets.schema.names
    assert sorted(r.id for r in left.collect()) == [3, 4, 5, 6, 7, 8]
    assert spark_rows(spark.read.parquet(f"{scratch}/audit")) == sorted([(1, 1), (100, 1), (9, 1), (12345, 0)], key=str)
    AJ.purge_deleted(left, deleted, f"{scratch}/again")
    assert spark_rows(spark.read.parquet(f"{scratch}/again/statuses")) == spark_rows(left)


def test_growth_is_learned_from_earlier_originals(spark, scratch):
    # Made-up originals whose counter triples after the first day.
    rows = [(i, START + timedelta(hours=i), 10 + i % 40, 5, 600, 60_000, 1000, 3 * (10 + i % 40)) for i in range(200)]
    days = spark.createDataFrame(rows, "tweet_id long, posted_at timestamp, early_retweets long, first_counter long, "
                                       "first_age long, last_age long, followers long, observed_peak long")
    model = FJ.fit_growth(days.where("tweet_id < 100"))
    model.write().save(f"{scratch}/model")
    later = FJ.forecast(days.where("tweet_id >= 100"), PipelineModel.load(f"{scratch}/model"))
    errors = FJ.forecast_errors(later).first()
    assert errors.originals == 100 and errors.model_error < 0.1 < 0.9 < errors.first_day_error
    assert FJ.fit_growth(days.limit(3)) is None
    assert all(r.predicted_peak == r.early_retweets for r in FJ.forecast(days.limit(3), None).collect())


def test_first_day_ends_after_24_hours(spark):
    def at(hours):
        return (START + timedelta(hours=hours)).strftime("%a %b %d %H:%M:%S +0000 %Y")

    def row(original, hours, counter):
        user = {"id": 1, "screen_name": "ann", "followers_count": 10}
        return {"id": 1, "created_at": at(hours), "retweeted_status": {
            "id": original, "created_at": at(0), "text": "", "retweet_count": counter, "user": user}}

    rows = [row(1, 0, 3), row(1, 24, 5), row(1, 24.01, 9), row(2, 2, 4), row(3, 30, 8), row(4, 1, -1)]
    found = FJ.first_days(spark.createDataFrame(rows, schemas.TWEET)).collect()
    assert sorted((r.tweet_id, r.early_retweets, r.observed_peak) for r in found) == [(1, 5, 9), (2, 4, None)]
    assert not math.isnan(found[0].last_age)

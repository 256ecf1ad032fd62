"""Forecasting how far an original status spreads from what its first day shows."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.timeparse import status_time
from ripple.operators.common import written
from ripple.operators.retweets import counted_rows, rt
from ripple.session import work_path
from ripple.sources.tables import read_tweets

_log = logging.getLogger(__name__)

DAY = 86_400
# Originals posted before this instant teach the model, the others are forecast.
SPLIT = datetime(2024, 3, 15, tzinfo=timezone.utc)
# With fewer originals to learn from, the counter of the first day is the forecast.
LEAST_TRAINING_ROWS = 20
FEATURES = ["log_counter", "log_first_counter", "log_first_hours", "log_last_hours", "log_followers"]


def first_days(tweets: DataFrame) -> DataFrame:
    """What the sightings of each original's first 24 hours show, and the peak of all of them.

    ``observed_peak`` is null where no sighting is older than that.
    """
    rows = counted_rows(tweets).select(
        rt()["id"].alias("tweet_id"), rt()["retweet_count"].alias("counter"), rt()["user"]["followers_count"].alias("followers"),
        status_time("created_at").alias("seen_at"), status_time(rt()["created_at"]).alias("posted_at"),
    ).where("counter >= 0 and seen_at is not null and posted_at is not null")
    posted = rows.groupBy("tweet_id").agg(F.min("posted_at").alias("posted_at"))
    aged = rows.drop("posted_at").join(posted, "tweet_id").withColumn(
        "age", F.unix_seconds("seen_at") - F.unix_seconds("posted_at"))

    def early(column: str) -> F.Column:
        return F.when(F.col("age").between(0, DAY), F.col(column))

    return aged.groupBy("tweet_id", "posted_at").agg(
        F.max(early("counter")).alias("early_retweets"),
        F.min(early("counter")).alias("first_counter"),
        F.min(early("age")).alias("first_age"),
        F.max(early("age")).alias("last_age"),
        F.max(early("followers")).alias("followers"),
        F.when(F.max("age") > DAY, F.max("counter")).alias("observed_peak"),
    ).where("early_retweets is not null")


def with_features(days: DataFrame) -> DataFrame:
    """Add the model's inputs, and ``growth``, the logarithm of what the peak adds to the first day."""
    return days.select(
        "*", F.log1p("early_retweets").alias("log_counter"), F.log1p("first_counter").alias("log_first_counter"),
        F.log1p(F.col("first_age") / 3600).alias("log_first_hours"),
        F.log1p(F.col("last_age") / 3600).alias("log_last_hours"),
        F.log1p(F.greatest(F.coalesce("followers", F.lit(0)), F.lit(0))).alias("log_followers"),
        (F.log1p("observed_peak") - F.log1p("early_retweets")).alias("growth"))


def fit_growth(days: DataFrame) -> PipelineModel | None:
    """Learn the growth after the first day from originals whose peak is known; None if there are too few."""
    known = with_features(days.where("observed_peak is not null"))
    if known.count() < LEAST_TRAINING_ROWS:
        return None
    # The Huber loss keeps a few originals that exploded late from raising every forecast.
    regression = LinearRegression(labelCol="growth", loss="huber", regParam=0.001, predictionCol="predicted_growth")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(known)


def forecast(days: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_peak``; a counter that was already reached is the least forecast."""
    if model is None:
        return days.withColumn("predicted_peak", F.col("early_retweets").cast("double"))
    growth = F.greatest(F.col("predicted_growth"), F.lit(0.0))
    return model.transform(with_features(days)).withColumn(
        "predicted_peak", (F.col("early_retweets") + 1) * F.exp(growth) - 1)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean error of logarithms of the model and of the first day's counter, and the originals compared."""
    peak = F.log1p("observed_peak")
    return forecasts.where("observed_peak is not null").agg(
        F.count("*").alias("originals"), F.avg(F.abs(F.log1p("predicted_peak") - peak)).alias("model_error"),
        F.avg(F.abs(F.log1p("early_retweets") - peak)).alias("first_day_error"))


def retweet_forecast_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                         split: datetime = SPLIT) -> DataFrame:
    """Forecast the peak counter of originals posted from ``split`` on, from earlier originals.

    Under ``output`` it writes the trained ``model`` (none if there was too little to learn
    from), the ``forecasts`` and their ``errors`` beside those of the first day's counter.
    """
    output = output or work_path(spark, "retweet_forecast")
    days = written(first_days(read_tweets(spark, tables_dir)), "first_days")
    model = fit_growth(days.where(F.col("posted_at") < F.lit(split)))
    if model is not None:
        model.write().overwrite().save(f"{output}/model")
    forecast(days.where(F.col("posted_at") >= F.lit(split)), model).select(
        "tweet_id", "posted_at", "early_retweets", "predicted_peak", "observed_peak"
    ).write.mode("overwrite").parquet(f"{output}/forecasts")
    forecasts = spark.read.parquet(f"{output}/forecasts")
    forecast_errors(forecasts).write.mode("overwrite").parquet(f"{output}/errors")
    _log.info("forecast errors: %s", spark.read.parquet(f"{output}/errors").first())
    return forecasts

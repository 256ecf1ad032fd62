"""Structured Streaming versions of ingest and the rankings.

Every query writes through ``foreachBatch`` into folders keyed by the micro-
batch id (``batch=N``), overwriting that folder.  Spark replays an
uncommitted batch with the same id and the same rows after a restart, so the
overwrite makes each batch land exactly once.  Stateful queries keep their
per-key aggregates in Spark's state store under the query's checkpoint
folder; their output is a log of updated keys, and the current table is the
latest value per key (:func:`resolve_latest`).

Each ``run_*`` function starts a query over a streaming DataFrame and
returns the running :class:`StreamingQuery`; the ``*_table`` functions read
the results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripple import schemas
from ripple.functions.timeparse import status_time
from ripple.operators import ranking as R
from ripple.operators.retweets import author, is_counted, retweeter, rt
from ripple.sources import fs
from ripple.sources import status_json as SJ
from ripple.sources.writers import write_ranking

BATCH = "batch"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table ``name`` of a tables folder as a stream of new files.

    The table may be one file or a folder of part files: a pattern that matches it reads both.
    """
    return stream_files(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema,
                        max_files_per_trigger)


def stream_files(spark: SparkSession, folder: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file that lands in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch=<id>``, replacing a partial earlier try.

    Readers of ``path`` see the batch id as the partition column ``batch``.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by a query so far (empty when it has written nothing)."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def resolve_latest(log: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """The latest value per key in an update log: the row of the highest batch."""
    latest = F.max_by(F.struct(*value_cols), F.col(BATCH))
    return log.groupBy(*key).agg(latest.alias("_v")).select(*key, *[f"_v.{c}" for c in value_cols])


# --------------------------------------------------------------------- ingest


def run_tweet_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Parse streamed collector lines; land valid statuses and quarantine the rest."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = SJ.parse_status_lines(batch)
        write_batch(SJ.accepted_statuses(parsed), table, batch_id)
        write_batch(SJ.rejected_lines(parsed), quarantine, batch_id)

    return _start(lines, handle, checkpoint, available_now=available_now)


INGEST_SCHEMA = f"{SJ.LANDED_SCHEMA}, {BATCH} int"


def ingested_table(spark: SparkSession, table: str) -> DataFrame:
    """The statuses landed so far, in flat form."""
    return SJ.flat_statuses(read_log(spark, table, INGEST_SCHEMA))


# ------------------------------------------------------- per-tweet maxima


def _counted(tweets: DataFrame) -> DataFrame:
    return tweets.where(is_counted()).select(
        author().alias("screen_name"),
        rt()["id"].alias("tweet_id"),
        rt()["retweet_count"].alias("retweet_count"),
    )


def run_max_per_tweet(tweets: DataFrame, output: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep each original's highest counter and sighting count current.

    The running aggregate lives in the state store; each batch's updated
    keys are appended to the output log.  Late rows count like any other.
    """
    running = _counted(tweets).groupBy("screen_name", "tweet_id").agg(
        F.max("retweet_count").alias("max_retweets"), F.count("*").alias("sightings")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return _start(running, handle, checkpoint, "update", available_now)


MAXIMA_LOG_SCHEMA = "screen_name string, tweet_id bigint, max_retweets bigint, sightings bigint, batch int"


def max_per_tweet_table(spark: SparkSession, output: str) -> DataFrame:
    log = read_log(spark, output, MAXIMA_LOG_SCHEMA)
    return resolve_latest(log, ["screen_name", "tweet_id"], ["max_retweets", "sightings"])


def run_top_influencers(tweets: DataFrame, output: str, checkpoint: str, k: int = R.DEFAULT_K,
                        available_now: bool = True) -> StreamingQuery:
    """Publish the top ``k`` after every batch from per-tweet maxima kept as state.

    Per-batch totals are never added up: an original's maximum can span
    batches.  The state store keeps each original's maximum and emits the
    ones a batch changed; they are merged into a compacted snapshot of all
    maxima (``maxima/batch=N``, built from the latest earlier snapshot), and
    the ranking is taken over that snapshot.  Each batch reads one snapshot,
    not the history of updates, and a replayed batch rebuilds the same one.
    """
    running = _counted(tweets).groupBy("screen_name", "tweet_id").agg(
        F.max("retweet_count").alias("max_retweets")
    )
    root = output.rstrip("/")
    snapshots = f"{root}/maxima"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [
            int(name.split("=", 1)[1])
            for name in fs.list_children(spark, snapshots)
            if name.startswith(f"{BATCH}=")
            and int(name.split("=", 1)[1]) < batch_id
            and fs.is_committed(spark, f"{snapshots}/{name}")
        ]
        maxima = batch.select("screen_name", "tweet_id", "max_retweets")
        if earlier:
            previous = spark.read.parquet(f"{snapshots}/{BATCH}={max(earlier)}")
            maxima = previous.unionByName(maxima).groupBy("screen_name", "tweet_id").agg(
                F.max("max_retweets").alias("max_retweets")
            )
        write_batch(maxima, snapshots, batch_id)
        current = spark.read.parquet(f"{snapshots}/{BATCH}={batch_id}")
        per_tweet = current.select("screen_name", "tweet_id", F.col("max_retweets").alias("retweets"))
        top = R.ranked_top_k(R.total_retweets_per_user(per_tweet), R.by_total(), k).select(
            F.col("rank").cast("int"), "screen_name", "total_retweets"
        ).persist()
        try:
            write_ranking(top, f"{root}/rankings/{BATCH}={batch_id}")
            write_batch(top, f"{root}/published", batch_id)
        finally:
            top.unpersist()

    return _start(running, handle, checkpoint, "update", available_now)


def latest_ranking(spark: SparkSession, output: str) -> DataFrame:
    """The most recently published ranking."""
    published = read_log(
        spark, f"{output.rstrip('/')}/published",
        "rank int, screen_name string, total_retweets bigint, batch int",
    )
    last = published.agg(F.max(BATCH).alias(BATCH))
    return published.join(F.broadcast(last), BATCH).select("rank", "screen_name", "total_retweets")


# ---------------------------------------------------------------------- edges


def run_edges(tweets: DataFrame, output: str, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
    """Accumulate distinct retweet edges with the first time each was collected.

    An edge is appended to the table at ``output`` once, by the batch that first sees
    it.  The state store holds each edge's earliest collection time; when a row that
    arrives out of order moves it, the new time goes to a table of corrections.
    """
    edges = tweets.where(
        F.col("retweeted_status").isNotNull() & retweeter().isNotNull() & author().isNotNull()
    ).select(retweeter().alias("src"), author().alias("dst"), "collected_at")
    running = edges.groupBy("src", "dst").agg(F.min("collected_at").alias("first_collected"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        known = edges_table(batch.sparkSession, output, before=batch_id).withColumnRenamed(
            "first_collected", "known_since")
        try:
            write_batch(rows.join(known, ["src", "dst"], "left_anti"), output, batch_id)
            moved = rows.join(known, ["src", "dst"]).where("first_collected < known_since")
            write_batch(moved.drop("known_since"), _corrections(output), batch_id)
        finally:
            rows.unpersist()

    return _start(running, handle, checkpoint, "update", available_now)


def _corrections(output: str) -> str:
    return output.rstrip("/") + "_earlier"


def edges_table(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """Each edge with its first collection time, optionally as of the start of a batch."""
    schema = "src string, dst string, first_collected timestamp, batch int"
    log = read_log(spark, output, schema).unionByName(read_log(spark, _corrections(output), schema))
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    return log.groupBy("src", "dst").agg(F.min("first_collected").alias("first_collected"))


# ------------------------------------------------------------ late arrivals


def run_late_quarantine(tweets: DataFrame, main: str, quarantine: str, checkpoint: str,
                        max_delay_seconds: int = 86400,
                        available_now: bool = True) -> StreamingQuery:
    """Route rows posted more than a day before collection (or undated) to a quarantine."""
    posted = status_time("created_at")
    delay_us = F.unix_micros("collected_at") - F.unix_micros(posted)
    classified = tweets.select(
        "*",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        F.when(posted.isNull(), F.lit("unparsed"))
        .when(delay_us > F.lit(max_delay_seconds * 1_000_000), F.lit("late"))
        .alias("reason"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            write_batch(rows.where(F.col("reason").isNull()).drop("delay_seconds", "reason"),
                        main, batch_id)
            write_batch(
                rows.where(F.col("reason").isNotNull()).select(
                    "id", "collected_at", "created_at", "delay_seconds", "reason"
                ),
                quarantine,
                batch_id,
            )
        finally:
            rows.unpersist()

    return _start(classified, handle, checkpoint, available_now=available_now)


def quarantine_table(spark: SparkSession, quarantine: str) -> DataFrame:
    log = read_log(
        spark, quarantine,
        "id bigint, collected_at timestamp, created_at string, delay_seconds bigint, "
        "reason string, batch int",
    )
    return log.select("id", "collected_at", "created_at", "delay_seconds", "reason")


TWEET_SCHEMA = schemas.TWEET
LINE_SCHEMA = schemas.LINE

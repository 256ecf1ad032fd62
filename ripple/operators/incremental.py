"""Day-by-day merging of batches into a persistent keyed table.

A daily job lands its input once, partitioned by day, and then merges one
day at a time into a keyed state table.  The state after day ``D`` is written
as its own folder (``state/day=D``), and ``merged/day=D`` records what the batch of
``D`` held.  A run continues with the first day whose batch is not recorded as it
is now: after a stop that is the first unmerged day, and when rows of an earlier day
arrive late, it is that day.  Later days are merged again on top, so the states and
everything published from them equal a run from scratch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.sources import fs

DAY = "day"


def _day_dirs(spark: SparkSession, path: str, committed_only: bool) -> list[str]:
    days = []
    for name in fs.list_children(spark, path):
        if name.startswith(f"{DAY}="):
            day = name.split("=", 1)[1]
            if not committed_only or fs.is_committed(spark, f"{path}/{name}"):
                days.append(day)
    return sorted(days)


def land_batches(batches: DataFrame, root: str) -> list[str]:
    """Write per-day batch rows (with a ``day`` column) partitioned by day.

    Returns the batch days, in order, from the partition folders written.
    """
    spark = batches.sparkSession
    path = f"{root}/batches"
    (
        batches.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )
    return _day_dirs(spark, path, committed_only=False)


def state_path(root: str, day: str) -> str:
    return f"{root}/state/{DAY}={day}"


def merged_path(root: str, day: str) -> str:
    return f"{root}/merged/{DAY}={day}"


def merged_days(spark: SparkSession, root: str) -> list[str]:
    """The days whose merge is complete under ``root``."""
    return _day_dirs(spark, f"{root}/merged", committed_only=True)


def batch_contents(spark: SparkSession, root: str, days: list[str]) -> dict[str, str]:
    """A short description of each landed day's rows that changes with them."""
    if not _day_dirs(spark, f"{root}/batches", committed_only=False):
        return dict.fromkeys(days, "")
    rows = spark.read.option("basePath", f"{root}/batches").schema(
        _batch_schema(spark, root)).parquet(f"{root}/batches")
    digest = F.sum(F.xxhash64(*[c for c in rows.columns if c != DAY]).cast("decimal(38,0)"))
    found = rows.groupBy(DAY).agg(F.concat_ws(" ", F.count("*"), digest).alias("contents")).collect()
    return dict.fromkeys(days, "") | {row[DAY]: row["contents"] for row in found}


def _batch_schema(spark: SparkSession, root: str) -> T.StructType:
    """The batches' own columns, with the day read as the text it was written as."""
    fields = spark.read.parquet(f"{root}/batches").schema.fields
    return T.StructType([T.StructField(f.name, T.StringType() if f.name == DAY else f.dataType)
                         for f in fields])


def merge_by_day(
    spark: SparkSession,
    root: str,
    days: list[str],
    merge: Callable[[DataFrame | None, DataFrame, str], DataFrame],
    on_merged: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame | None:
    """Merge each landed day into the state, in order, from the first new or changed one.

    ``merge(state, batch, day)`` returns the new state (``state`` is None
    before the first day).  ``on_merged(day, state)`` runs after each day's
    state is committed, e.g. to publish that day's ranking.  A day without a
    batch keeps the state as it is.  Returns the final state, or None when no
    batch has landed.
    """
    contents, done = batch_contents(spark, root, days), merged_days(spark, root)
    if not any(contents.values()):
        return None
    batches = spark.read.schema(_batch_schema(spark, root)).parquet(f"{root}/batches")
    current, previous = True, None
    for number, day in enumerate(days):
        current = current and done[number:number + 1] == [day] and (
            spark.read.text(merged_path(root, day)).first()[0] == contents[day])
        if not current:
            state = spark.read.parquet(state_path(root, previous)) if previous else None
            merged = merge(state, batches.where(F.col(DAY) == day).drop(DAY), day)
            merged.write.mode("overwrite").parquet(state_path(root, day))
            if on_merged is not None:
                on_merged(day, spark.read.parquet(state_path(root, day)))
            spark.createDataFrame([(contents[day],)], "value string").coalesce(1).write.mode(
                "overwrite").text(merged_path(root, day))
        previous = day
    return spark.read.parquet(state_path(root, previous))

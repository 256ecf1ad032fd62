"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.session import checkpoint_folder, work_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and read it back from there.

    Unlike a local checkpoint, the data survives the loss of the executor
    that computed it, and the returned plan no longer carries the lineage.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Like :func:`cut_lineage`, but the table's size is known afterwards.  A checkpoint keeps
    the planner's estimate, and where each round joins the last one several times, that
    estimate soon has so many digits that planning takes longer than the work.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_row_number(df: DataFrame, keys: list[str], order: list[Column],
                     name: str = "position") -> DataFrame:
    """Number the rows of each key group 1..n in ``order``, without one task per group.

    A window partitioned by the keys would put a whole group in one task, and
    one group may hold a large share of all rows.  Instead the rows are
    range-partitioned on the keys *and* the order, so a large group spans
    several partitions; the sorted rows are materialised once (every later
    use sees the same partitions), each (group, partition) slice is counted,
    and a row's number is its position in its slice plus the row count of
    the group's earlier slices.  ``order`` must be a total order within a
    group for the numbering to be repeatable.
    """
    ordered = cut_lineage(
        df.orderBy(*[F.col(k).asc_nulls_last() for k in keys], *order).select(
            "*",
            F.spark_partition_id().alias("_rn_part"),
            F.monotonically_increasing_id().alias("_rn_seq"),
        )
    )
    earlier = Window.partitionBy(*keys).orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy(*keys, "_rn_part").agg(F.count("*").alias("_rn_rows")).select(
        *keys, "_rn_part", F.coalesce(F.sum("_rn_rows").over(earlier), F.lit(0)).alias("_rn_offset")
    )
    within = Window.partitionBy(*keys, "_rn_part").orderBy("_rn_seq")
    join_keys = [ordered[k].eqNullSafe(offsets[k]) for k in keys] + [
        ordered["_rn_part"] == offsets["_rn_part"]
    ]
    joined = ordered.join(offsets, join_keys).select(
        ordered["*"], offsets["_rn_offset"]
    )
    return joined.withColumn(
        name, (F.col("_rn_offset") + F.row_number().over(within)).cast("int")
    ).drop("_rn_part", "_rn_seq", "_rn_offset")


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without gathering them into one task.

    The one-group case of :func:`group_row_number`: only one count per
    partition is ranked in a single task.
    """
    ordered = cut_lineage(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_rn_part"),
            F.monotonically_increasing_id().alias("_rn_seq"),
        )
    )
    earlier = Window.orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_rn_part").agg(F.count("*").alias("_rn_rows")).select(
        "_rn_part", F.coalesce(F.sum("_rn_rows").over(earlier), F.lit(0)).alias("_rn_offset")
    )
    within = Window.partitionBy("_rn_part").orderBy("_rn_seq")
    return (
        ordered.join(F.broadcast(offsets), "_rn_part")
        .withColumn(name, (F.col("_rn_offset") + F.row_number().over(within)).cast("int"))
        .drop("_rn_part", "_rn_seq", "_rn_offset")
    )

"""Score propagation over the retweet graph: undamped rounds and damped PageRank.

Both loops keep the graph as a *link table* ``(src, dst, out_degree)``,
computed once, hash-partitioned by ``src`` and
checkpointed, so each round shuffles only the scores (one row per vertex) and
the incoming sums (partially aggregated per target before the shuffle).  The
scores are checkpointed to the shared checkpoint folder every round, which
cuts the lineage (the plan does not grow with the rounds) and lets a lost
executor's work be recovered from storage rather than recomputed from round 1.
Only one row of statistics per round comes back to the driver.

Undamped rounds (score only moves along links; nothing is added or kept back)::

    new(v) = sum over edges u->v of old(u) / out_degree(u)

Damped PageRank (Brin and Page, 1998) with the score of vertices without
out-links spread evenly (Langville and Meyer, 2004); scores start at 1 and
sum to the vertex count N::

    new(v) = (1 - d) + d * (sum over u->v of old(u) / out_degree(u) + D / N)

where D is the total old score of vertices without out-links.  Iteration stops
after the first round whose mean absolute change is below ``tol``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.operators.common import cut_lineage
from ripple.operators.graph import distinct_edges

DAMPING = 0.85
TOLERANCE = 1e-6
MAX_ROUNDS = 100

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType()),
        T.StructField("mean_abs_change", T.DoubleType()),
        T.StructField("max_abs_change", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("dangling_total", T.DoubleType()),
    ]
)


class NotConverged(RuntimeError):
    """Raised when PageRank has not settled within the allowed rounds."""


class RoundStore:
    """Each round's scores, checkpointed to the shared checkpoint folder.

    Checkpointing a round cuts the lineage, so the plan does not grow with
    the rounds and a lost executor never forces a recompute from round 1.
    The round's statistics are observed while the round is computed, so a
    round is one job.
    Spark removes a round's files once nothing refers to it (with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def save(self, df: DataFrame, i: int, *metrics) -> tuple[DataFrame, dict]:
        if not metrics:
            return cut_lineage(df), {}
        observation = Observation(f"pagerank_round_{i}_{uuid.uuid4().hex[:8]}")
        saved = cut_lineage(df.observe(observation, *metrics))
        return saved, observation.get


# Edges per partition of the cached link table: few enough that every round uses many cores.
LINKS_PER_PARTITION = 250_000


def link_table(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct edges with the source's out-degree, partitioned by source."""
    d = distinct_edges(edges)
    degrees = d.groupBy("src").agg(F.count("*").alias("_out"))
    links = d.join(degrees, "src").select("src", "dst", F.col("_out").alias("out_degree"))
    return links.repartition(partitions, "src") if partitions else links.repartition("src")


def cached_links(edges: DataFrame) -> DataFrame:
    """The link table, computed once and kept by the executors for all rounds.

    Cached data keeps its hash partitioning by ``src``, so the per-round join
    with the scores shuffles only the scores (one row per vertex) and builds
    its hash table from them; the edges are neither reshuffled, sorted nor
    broadcast.  A lost block is recomputed from the short lineage (scan and
    two aggregations), not from earlier rounds.  The partition count follows
    the edge count (``LINKS_PER_PARTITION``), whatever the size of the graph.
    """
    edges = cut_lineage(distinct_edges(edges))
    partitions = max(1, -(-edges.count() // LINKS_PER_PARTITION))
    links = link_table(edges, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    links.count()
    return links


def sending_side(scores: DataFrame) -> DataFrame:
    """Scores renamed for the join with the links, with the join strategy fixed.

    The scores are shuffled to the links' partitioning and a hash table is built from
    them; the links are neither moved nor broadcast.
    """
    return scores.select(F.col("screen_name").alias("src"), F.col("score").alias("_s")).hint("shuffle_hash")


def _received(links: DataFrame, scores: DataFrame) -> DataFrame:
    """Sum of shares received per target: ``(dst, received)``."""
    sending = sending_side(scores)
    return (
        links.join(sending, "src")
        .groupBy("dst")
        .agg(F.sum(F.col("_s") / F.col("out_degree")).alias("received"))
    )


# ------------------------------------------------------------ undamped rounds


def pagerank_rounds(edges: DataFrame, rounds: int, scores: DataFrame | None = None,
                    materialize=None) -> DataFrame:
    """Repeat the undamped round ``rounds`` times.

    Starts from ``scores`` (a saved snapshot) or from score 1 per source.
    Each round's scores are cut from the lineage before the next round:
    checkpointed, or, when ``materialize(i, scores)`` is given, written by it
    (e.g. as a snapshot a later run can resume from) and read back from what
    it returns.
    """
    links = cached_links(edges)
    if scores is None:
        scores = links.select(F.col("src").alias("screen_name")).distinct().withColumn(
            "score", F.lit(1.0)
        )
    current = scores.select("screen_name", "score")
    store = RoundStore(edges.sparkSession)
    for i in range(1, rounds + 1):
        received = _received(links, current)
        new = received.select(F.col("dst").alias("screen_name"), F.col("received").alias("score"))
        if materialize is None:
            current, _ = store.save(new, i)
        else:
            current = materialize(i, new)
    links.unpersist()
    return current


# ------------------------------------------------------------- damped PageRank


@dataclass
class PageRankResult:
    scores: DataFrame  # (screen_name, score)
    trace: list[tuple]  # (round, mean_abs_change, max_abs_change, total, dangling_total)
    vertices: int

    def trace_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.trace, TRACE_SCHEMA)


def pagerank_converged(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ROUNDS,
) -> PageRankResult:
    """Damped PageRank until the mean absolute change falls below ``tol``.

    ``vertices`` (one column ``screen_name``) defaults to all edge endpoints;
    when given, edges must have both ends among them.  Raises
    :class:`NotConverged` when ``max_iter`` rounds are not enough.  An empty
    vertex set gives an empty result.
    """
    spark = edges.sparkSession
    links = cached_links(edges)
    if vertices is None:
        vertices = links.select(F.col("src").alias("screen_name")).union(
            links.select(F.col("dst").alias("screen_name"))
        )
    senders = links.select(F.col("src").alias("_sender")).distinct()
    state = cut_lineage(
        vertices.select("screen_name")
        .distinct()
        .join(senders, F.col("screen_name") == F.col("_sender"), "left")
        .select(
            "screen_name",
            F.col("_sender").isNull().alias("dangling"),
            F.lit(1.0).alias("score"),
        )
    )
    counts = state.agg(
        F.count("*").alias("n"), F.count(F.when(F.col("dangling"), 1)).alias("nd")
    ).first()
    n = int(counts["n"])
    if n == 0:
        links.unpersist()
        return PageRankResult(state.select("screen_name", "score"), [], 0)
    dangling_total = float(counts["nd"])
    trace: list[tuple] = []
    store = RoundStore(spark)
    for rnd in range(1, max_iter + 1):
        # One aggregation per round: each vertex's incoming shares and its own
        # previous row meet in the same group, so no join back to the state.
        shares = links.join(sending_side(state), "src").select(
            F.col("dst").alias("screen_name"),
            (F.col("_s") / F.col("out_degree")).alias("_in"),
            F.lit(None).cast("double").alias("_old"),
            F.lit(None).cast("boolean").alias("dangling"),
        )
        own = state.select(
            "screen_name", F.lit(0.0).alias("_in"), F.col("score").alias("_old"), "dangling"
        )
        grouped = shares.unionByName(own).groupBy("screen_name").agg(
            F.sum("_in").alias("received"),
            F.max("_old").alias("_old"),
            F.max("dangling").alias("dangling"),
        )
        teleport = F.lit(1.0 - damping) + F.lit(damping) * (
            F.col("received") + F.lit(dangling_total / n)
        )
        nxt = grouped.select(
            "screen_name",
            "dangling",
            teleport.alias("score"),
            F.abs(teleport - F.col("_old")).alias("_change"),
        )
        state, stats = store.save(
            nxt,
            rnd,
            F.avg("_change").alias("mean"),
            F.max("_change").alias("max"),
            F.sum("score").alias("total"),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dangling"),
        )
        trace.append(
            (rnd, float(stats["mean"]), float(stats["max"]), float(stats["total"]),
             float(stats["dangling"]))
        )
        state = state.select("screen_name", "dangling", "score")
        dangling_total = float(stats["dangling"])
        if stats["mean"] < tol:
            links.unpersist()
            return PageRankResult(state.select("screen_name", "score"), trace, n)
    links.unpersist()
    raise NotConverged(f"PageRank did not settle within {max_iter} rounds")


def scored_network(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Edges with both end scores; a vertex without out-edges gives one row with null dst.

    ``scores`` holds every vertex; ``edges`` are distinct and among them.
    """
    src = scores.select(F.col("screen_name").alias("src"), F.col("score").alias("src_score"))
    dst = scores.select(F.col("screen_name").alias("dst"), F.col("score").alias("dst_score"))
    out = src.join(distinct_edges(edges), "src", "left")
    return out.join(dst, "dst", "left").select("src", "src_score", "dst", "dst_score")

"""Score propagation jobs: undamped rounds over saved graphs, damped PageRank networks.

``pagerank_job`` continues a saved run: it reads a saved graph and its latest
score snapshot and writes the next snapshot.  The network jobs restrict the
retweet graph to a set of names (the top authors, a watchlist) and score that
network with damped PageRank.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators import graph as G
from ripple.operators import pagerank as PR
from ripple.operators import ranking as R
from ripple.operators.common import cut_lineage
from ripple.operators.retweets import retweet_edges
from ripple.plans.graph_jobs import EDGES_SQL, edges_of
from ripple.plans.ranking_jobs import (
    TOPIC_AS_OF,
    TOPIC_MONTHS,
    topic_month_tweets,
    watchlist_names,
)
from ripple.session import work_path
from ripple.sources import fs
from ripple.sources import textformats as TF
from ripple.sources.tables import read_lines, read_tweets
from ripple.sources.writers import (
    score_snapshot_path,
    scored_adjacency_line,
    write_lines,
    write_scores,
)

UNDAMPED_ROUNDS = 3


# ------------------------------------------------------------ undamped rounds


def latest_committed_round(spark: SparkSession, root: str, limit: int) -> int | None:
    """The highest round ``<= limit`` whose snapshot under ``root`` was fully written."""
    best = None
    for i in range(0, limit + 1):
        if fs.is_committed(spark, score_snapshot_path(root, i)):
            best = i
    return best


def read_snapshot(spark: SparkSession, root: str, i: int) -> DataFrame:
    """A snapshot this library saved (one line per name) as ``(screen_name, score)``."""
    return read_snapshot_path(spark, score_snapshot_path(root, i))


def undamped_rounds_to_files(edges: DataFrame, rounds: int, root: str) -> DataFrame:
    """Run ``rounds`` undamped rounds, saving each under ``root``; resume if possible.

    Round ``i`` is saved as ``iteration_i/weight`` (round 0, the start, as
    ``weight``).  When earlier snapshots are already committed under ``root``
    the run continues from the latest one, and never rewrites it, so a
    resumed run equals an unbroken one.
    """
    spark = edges.sparkSession
    done = latest_committed_round(spark, root, rounds)
    if done is None:
        start = G.initial_scores(G.distinct_edges(edges))
        write_scores(start, score_snapshot_path(root, 0))
        done = 0
    if done == rounds:
        return read_snapshot(spark, root, rounds)
    scores = read_snapshot(spark, root, done)

    def save(i: int, current: DataFrame) -> DataFrame:
        write_scores(current, score_snapshot_path(root, done + i))
        return read_snapshot(spark, root, done + i)

    return PR.pagerank_rounds(edges, rounds - done, scores, materialize=save)


def pagerank_undamped_rounds(spark: SparkSession, tables_dir: str, rounds: int = UNDAMPED_ROUNDS,
                             output: str | None = None) -> DataFrame:
    """Three (``rounds``) undamped rounds over the whole retweet graph from score 1."""
    root = output or work_path(spark, "undamped_rounds")
    return undamped_rounds_to_files(edges_of(spark, tables_dir), rounds, root)


def pagerank_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One undamped round from the latest saved snapshot over the saved graph.

    The graph comes from the ``graph/`` lines of ``adjacency_lines`` and the
    start scores from the highest snapshot in ``weight_lines``; the new
    scores are written under ``iteration_<N+1>/weight`` in ``output``.  A
    rerun finds that snapshot committed and returns it without rewriting.
    """
    edges = TF.graph_edges(read_lines(spark, tables_dir, "adjacency_lines"))
    weight_lines = read_lines(spark, tables_dir, "weight_lines")
    latest = TF.snapshots_present(weight_lines).agg(F.max("snapshot")).first()[0]
    if latest is None:
        raise ValueError("no score snapshot to continue from")
    start = TF.read_weights(weight_lines).where(F.col("snapshot") == latest)
    target = score_snapshot_path(output or work_path(spark, "pagerank_job"), latest + 1)
    if fs.is_committed(spark, target):
        return read_snapshot_path(spark, target)
    def save(_: int, scores: DataFrame) -> DataFrame:
        write_scores(scores, target)
        return read_snapshot_path(spark, target)

    return PR.pagerank_rounds(edges, 1, start.select("screen_name", "score"), materialize=save)


def read_snapshot_path(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``name<TAB>score`` lines written by :func:`write_scores`.

    Each name occurs once, so the lines are split and converted without the
    de-duplicating aggregation that hand-kept snapshots need.
    """
    # A name may hold tabs of its own; the last one ends it.
    name = F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)$", 1)
    score = F.substring_index("value", "\t", -1)
    return spark.read.schema("value string").text(path).select(
        name.alias("screen_name"), score.cast("double").alias("score")
    )


# ------------------------------------------------------------ damped PageRank


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped PageRank over the whole retweet graph until the scores settle."""
    return PR.pagerank_converged(edges_of(spark, tables_dir)).scores


def pagerank_convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per PageRank round: mean and max change, total and dangling total."""
    return PR.pagerank_converged(edges_of(spark, tables_dir)).trace_frame(spark)


def top_pagerank_authors(spark: SparkSession, tables_dir: str, k: int = R.DEFAULT_K) -> DataFrame:
    """The ``k`` users with the highest converged PageRank score, with their degrees."""
    edges = edges_of(spark, tables_dir)
    scores = PR.pagerank_converged(edges).scores
    order = [F.round("score", 6).desc(), F.col("screen_name").asc()]
    top = R.ranked_top_k(scores, order, k)
    degrees = G.vertex_degrees(edges)
    return (
        top.join(degrees, "screen_name", "left")
        .select(
            F.col("rank").cast("int"),
            "screen_name",
            "score",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        )
    )


def ranking_vs_pagerank(spark: SparkSession, tables_dir: str, k: int = R.DEFAULT_K) -> DataFrame:
    """The top ``k`` authors by retweet total beside their PageRank score and in-degree."""
    tweets = read_tweets(spark, tables_dir)
    edges = edges_of(spark, tables_dir)
    top = R.top_influencers(tweets, k)
    scores = PR.pagerank_converged(edges).scores.select(
        "screen_name", F.col("score").alias("pagerank_score")
    )
    indeg = G.in_degrees(edges).select(F.col("dst").alias("screen_name"), "in_degree")
    return (
        top.join(scores, "screen_name", "left")
        .join(indeg, "screen_name", "left")
        .select(
            "rank",
            "screen_name",
            "total_retweets",
            "pagerank_score",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        )
    )


def scored_network_of(edges: DataFrame, names: DataFrame, small: bool) -> DataFrame:
    """The network among ``names`` with damped PageRank scores computed on it."""
    # Both are used several times from here on, so the source table is read once for each.
    names = cut_lineage(names)
    sub = cut_lineage(G.distinct_edges(G.induced_subgraph(edges, names, small=small)))
    vertices = names.select("screen_name").distinct()
    result = PR.pagerank_converged(sub, vertices=vertices)
    return PR.scored_network(sub, result.scores)


def write_network(network: DataFrame, path: str) -> None:
    """Write ``src:score<TAB>,dst1,dst2`` lines, one per vertex of the network."""
    per_vertex = network.groupBy("src", "src_score").agg(
        F.sort_array(F.collect_set("dst")).alias("dsts")
    )
    write_lines(
        per_vertex.select(
            scored_adjacency_line(F.col("src"), F.col("src_score"), F.col("dsts")).alias("value")
        ),
        path,
    )


def influencer_network_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                           k: int = R.DEFAULT_K) -> DataFrame:
    """The network among the ``k`` most retweeted authors, scored with PageRank on it."""
    tweets = read_tweets(spark, tables_dir)
    top = R.top_influencers(tweets, k).select("screen_name")
    network = scored_network_of(edges_of(spark, tables_dir), top, small=True)
    write_network(network, output or work_path(spark, "influencer_network"))
    return network


def topic_month_network_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                            as_of: datetime = TOPIC_AS_OF, months: int = TOPIC_MONTHS,
                            keywords: list[str] | None = None,
                            k: int = R.DEFAULT_K) -> DataFrame:
    """The network among the top topic influencers of the month before ``as_of``."""
    tweets = topic_month_tweets(read_tweets(spark, tables_dir), as_of, months, keywords)
    top = R.top_influencers(tweets, k).select("screen_name")
    network = scored_network_of(retweet_edges(tweets), top, small=True)
    write_network(network, output or work_path(spark, "topic_month_network"))
    return network


def watchlist_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network among watchlisted names, scored with PageRank on that network."""
    names = watchlist_names(spark, tables_dir)
    return scored_network_of(edges_of(spark, tables_dir), names, small=False)


# ------------------------------------------------------- saved graph formats


def read_scored_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ``scored/`` lines parsed into source, score and targets."""
    return TF.read_scored_adjacency(read_lines(spark, tables_dir, "adjacency_lines"))


def filter_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved scored adjacency rows whose source has out-links."""
    return TF.filter_linked(TF.read_scored_adjacency(read_lines(spark, tables_dir, "adjacency_lines")))


def adjacency_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved graph lines that fail to parse, with the reason."""
    return TF.adjacency_rejects(read_lines(spark, tables_dir, "adjacency_lines"))


def write_scored_adjacency(spark: SparkSession, tables_dir: str,
                           output: str | None = None) -> DataFrame:
    """Combine the saved graph with its latest snapshot into scored adjacency lines."""
    graph = TF.graph_lines(read_lines(spark, tables_dir, "adjacency_lines"))
    adjacency = graph.select("src", F.explode_outer("dsts").alias("dst")).groupBy("src").agg(
        F.sort_array(F.collect_set("dst")).alias("dsts")
    )
    weight_lines = read_lines(spark, tables_dir, "weight_lines")
    latest = TF.snapshots_present(weight_lines).agg(F.max("snapshot").alias("snapshot"))
    scores = TF.read_weights(weight_lines).join(F.broadcast(latest), "snapshot").select(
        F.col("screen_name").alias("src"), "score"
    )
    rows = adjacency.join(scores, "src").select(
        "src",
        "score",
        "dsts",
        scored_adjacency_line(F.col("src"), F.col("score"), F.col("dsts")).alias("line"),
    )
    write_lines(rows.select(F.col("line").alias("value")),
                output or work_path(spark, "scored_adjacency"))
    return rows


def score_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How scores changed from each saved snapshot to the next."""
    lines = read_lines(spark, tables_dir, "weight_lines")
    weights = TF.read_weights(lines)
    present = TF.snapshots_present(lines)
    pairs = present.alias("cur").join(
        present.alias("prev"), F.col("prev.snapshot") == F.col("cur.snapshot") - 1
    ).select(F.col("cur.snapshot").alias("iteration"))
    cur = weights.select(F.col("snapshot").alias("iteration"), "screen_name",
                         F.col("score").alias("cur"))
    prev = weights.select((F.col("snapshot") + 1).alias("iteration"), "screen_name",
                          F.col("score").alias("prev"))
    both = cur.join(prev, ["iteration", "screen_name"], "full_outer")
    stats = both.groupBy("iteration").agg(
        F.count(F.when(F.col("cur").isNotNull() & F.col("prev").isNotNull(), 1)).alias("common"),
        F.count(F.when(F.col("cur").isNotNull() & F.col("prev").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("cur").isNull() & F.col("prev").isNotNull(), 1)).alias("dropped"),
        F.avg(F.abs(F.col("cur") - F.col("prev"))).alias("mean_abs_change"),
        F.sum("cur").alias("total"),
    )
    return pairs.join(stats, "iteration", "left").select(
        F.col("iteration").cast("int"),
        F.coalesce("common", F.lit(0)).cast("bigint").alias("common"),
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        "mean_abs_change",
        "total",
    )


# SQL twins where the result can be stated in SQL.

_WEIGHTS_SQL = """
WITH t AS (
  SELECT CASE WHEN starts_with(file_name, 'weight/') THEN 0
              WHEN regexp_matches(file_name, '^iteration_[0-9]+/weight/')
              THEN CAST(regexp_extract(file_name, '^iteration_([0-9]+)/weight/', 1) AS INTEGER) END AS snapshot,
         string_split_regex(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '\\s+') AS tok,
         regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS s
  FROM weight_lines
), v AS (
  SELECT snapshot, tok[1] AS screen_name, TRY_CAST(tok[2] AS DOUBLE) AS score FROM t
  WHERE snapshot IS NOT NULL AND s <> '' AND len(tok) = 2
    AND regexp_full_match(tok[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT snapshot, screen_name, max(score) AS score FROM v
WHERE score >= 0 AND isfinite(score) GROUP BY 1, 2
"""

SCORE_SNAPSHOT_DIFF_SQL = f"""
WITH w AS ({_WEIGHTS_SQL}),
present AS (
  SELECT DISTINCT CASE WHEN starts_with(file_name, 'weight/') THEN 0
              WHEN regexp_matches(file_name, '^iteration_[0-9]+/weight/')
              THEN CAST(regexp_extract(file_name, '^iteration_([0-9]+)/weight/', 1) AS INTEGER) END AS snapshot
  FROM weight_lines
),
pairs AS (SELECT c.snapshot AS iteration FROM present c JOIN present p ON p.snapshot = c.snapshot - 1
          WHERE c.snapshot IS NOT NULL),
j AS (
  SELECT coalesce(c.snapshot, p.snapshot + 1) AS iteration, c.score AS cur, p.score AS prev
  FROM w c FULL OUTER JOIN (SELECT * FROM w) p
    ON c.screen_name = p.screen_name AND c.snapshot = p.snapshot + 1
)
SELECT CAST(pairs.iteration AS INTEGER) AS iteration,
       count(CASE WHEN cur IS NOT NULL AND prev IS NOT NULL THEN 1 END) AS common,
       count(CASE WHEN cur IS NOT NULL AND prev IS NULL THEN 1 END) AS added,
       count(CASE WHEN cur IS NULL AND prev IS NOT NULL THEN 1 END) AS dropped,
       avg(abs(cur - prev)) AS mean_abs_change, sum(cur) AS total
FROM pairs LEFT JOIN j ON j.iteration = pairs.iteration
GROUP BY pairs.iteration
"""

_GRAPH_EDGES_SQL = """
WITH g AS (
  SELECT string_split(value, chr(9)) AS f FROM adjacency_lines WHERE starts_with(file_name, 'graph/')
), v AS (
  SELECT regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS src, f[2] AS targets FROM g WHERE len(f) = 2
), e AS (
  SELECT src, regexp_replace(unnest(string_split(targets, ',')), '^\\s+|\\s+$', '', 'g') AS dst
  FROM v WHERE src <> ''
)
SELECT DISTINCT src, dst FROM e WHERE dst <> ''
"""

PAGERANK_JOB_SQL = f"""
WITH w AS ({_WEIGHTS_SQL}),
latest AS (
  SELECT max(CASE WHEN starts_with(file_name, 'weight/') THEN 0
              WHEN regexp_matches(file_name, '^iteration_[0-9]+/weight/')
              THEN CAST(regexp_extract(file_name, '^iteration_([0-9]+)/weight/', 1) AS INTEGER) END) AS s
  FROM weight_lines
),
start AS (SELECT screen_name, score FROM w WHERE snapshot = (SELECT s FROM latest)),
e AS ({_GRAPH_EDGES_SQL}),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY 1)
SELECT e.dst AS screen_name, sum(start.score / d.deg) AS score
FROM e JOIN d USING (src) JOIN start ON start.screen_name = e.src
GROUP BY e.dst
"""

PAGERANK_UNDAMPED_ROUNDS_SQL = f"""
WITH RECURSIVE e AS ({EDGES_SQL}),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY 1),
r0 AS (SELECT DISTINCT src AS screen_name, 1.0::DOUBLE AS score FROM e),
r1 AS (SELECT e.dst AS screen_name, sum(r0.score / d.deg) AS score
       FROM e JOIN d USING (src) JOIN r0 ON r0.screen_name = e.src GROUP BY 1),
r2 AS (SELECT e.dst AS screen_name, sum(r1.score / d.deg) AS score
       FROM e JOIN d USING (src) JOIN r1 ON r1.screen_name = e.src GROUP BY 1),
r3 AS (SELECT e.dst AS screen_name, sum(r2.score / d.deg) AS score
       FROM e JOIN d USING (src) JOIN r2 ON r2.screen_name = e.src GROUP BY 1)
SELECT screen_name, score FROM r3
"""

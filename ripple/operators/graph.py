"""The retweet graph: distinct edges, adjacency lists, degrees, subgraphs.

The graph is kept as an edge table ``(src, dst)``; adjacency arrays are only
built for output.  Retweet graphs are heavy-tailed (one author may receive a
large share of all edges), so every aggregate here is a hash aggregate with
map-side partial aggregation, and no operator gathers a vertex's neighbours
into one array except :func:`adjacency_lists`, whose output format needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Collapse repeated retweets between two users into one edge."""
    return edges.select("src", "dst").distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each source with its distinct targets sorted ascending: ``(src, dsts)``.

    The set is built by a partial ``collect_set`` per task, merged per source,
    so repeated edges never cross the shuffle.  One source's target list must
    fit in a task's memory; it is bounded by the number of distinct authors
    that user retweeted.
    """
    return edges.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("dsts"))


def induced_subgraph(edges: DataFrame, names: DataFrame, small: bool = False) -> DataFrame:
    """Edges whose two ends are both in ``names`` (a one-column ``screen_name`` frame).

    ``small`` marks a name set with a proven size bound (a top-K list), which
    is then broadcast; otherwise the planner decides from its statistics.
    """
    side = names.select(F.col("screen_name").alias("_name")).distinct()
    if small:
        side = F.broadcast(side)
    kept = edges.join(side, edges["src"] == side["_name"], "left_semi")
    return kept.join(side, kept["dst"] == side["_name"], "left_semi")


def initial_scores(edges: DataFrame, score: float = 1.0) -> DataFrame:
    """Score ``score`` for each source vertex; vertices only retweeted get no row."""
    return (
        edges.select(F.col("src").alias("screen_name"))
        .distinct()
        .withColumn("score", F.lit(float(score)))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Distinct targets per source (a self-loop counts): ``(src, out_degree)``."""
    return distinct_edges(edges).groupBy("src").agg(F.count("*").alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Distinct sources per target: ``(dst, in_degree)``."""
    return distinct_edges(edges).groupBy("dst").agg(F.count("*").alias("in_degree"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Every endpoint of the distinct graph with its in- and out-degree.

    One pass: each edge contributes (src, out+1) and (dst, in+1), summed per
    vertex, so both degrees come from a single shuffle.
    """
    d = distinct_edges(edges)
    contributions = d.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("v"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("v"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("c")
    ).select("c.*")
    return contributions.groupBy(F.col("v").alias("screen_name")).agg(
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("o").cast("bigint").alias("out_degree"),
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """How many vertices have each in- and out-degree (0 included)."""
    degrees = vertex_degrees(edges)
    both = degrees.select(
        F.explode(
            F.array(
                F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("degree")),
                F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("degree")),
            )
        ).alias("d")
    ).select("d.*")
    return both.groupBy("kind", "degree").agg(F.count("*").alias("vertices"))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``user_a < user_b`` with edges both ways.

    Each edge is keyed by its ordered pair; a pair is mutual when it was seen
    in both directions.  One aggregation, no self-join.
    """
    d = distinct_edges(edges).where(F.col("src") != F.col("dst"))
    keyed = d.select(
        F.least("src", "dst").alias("user_a"),
        F.greatest("src", "dst").alias("user_b"),
    )
    return keyed.groupBy("user_a", "user_b").agg(F.count("*").alias("_n")).where(
        F.col("_n") == 2
    ).select("user_a", "user_b")


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Endpoints with no outgoing edge, with their in-degree."""
    return (
        vertex_degrees(edges)
        .where(F.col("out_degree") == 0)
        .select("screen_name", "in_degree")
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: vertices, edges, self_loops, no_out, no_in, retweet_rows."""
    rows = edges.agg(F.count("*").alias("retweet_rows"))
    d = distinct_edges(edges)
    edge_stats = d.agg(
        F.count("*").alias("edges"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
    )
    vertex_stats = vertex_degrees(edges).agg(
        F.count("*").alias("vertices"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("no_out"),
        F.count(F.when(F.col("in_degree") == 0, 1)).alias("no_in"),
    )
    return _one_row(vertex_stats, edge_stats, rows)


_SUMMARY_COLUMNS = ["vertices", "edges", "self_loops", "no_out", "no_in", "retweet_rows"]


def _one_row(*single_rows: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row, without a join."""
    aligned = []
    for frame in single_rows:
        aligned.append(
            frame.select(
                *[
                    (F.col(c) if c in frame.columns else F.lit(None)).cast("bigint").alias(c)
                    for c in _SUMMARY_COLUMNS
                ]
            )
        )
    union = aligned[0]
    for frame in aligned[1:]:
        union = union.unionByName(frame)
    return union.agg(*[F.max(c).alias(c) for c in _SUMMARY_COLUMNS])

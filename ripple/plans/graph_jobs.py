"""Graph building and graph reports over a folder of tables.

The retweet graph's edges run from the retweeter (``user.screen_name``) to the
original's author; names are case-sensitive, repeated retweets collapse to
one edge and self-retweets are kept as self-links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators import graph as G
from ripple.operators import ranking as R
from ripple.operators.retweets import author, retweeter, rt, is_retweet, retweet_edges
from ripple.plans.ranking_jobs import READ_NAMES_SQL, watchlist_names
from ripple.session import work_path
from ripple.sources.tables import read_tweets
from ripple.sources.writers import write_graph


def edges_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retweeter -> author rows (repeats kept) of the status table."""
    return retweet_edges(read_tweets(spark, tables_dir))


EDGES_SQL = """
SELECT DISTINCT "user".screen_name AS src, retweeted_status.user.screen_name AS dst
FROM tweets
WHERE retweeted_status IS NOT NULL AND "user".screen_name IS NOT NULL
  AND retweeted_status.user.screen_name IS NOT NULL
"""


def graph_building_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build the adjacency lists of the whole retweet graph and write them.

    Writes ``graph/`` (``src<TAB>,dst1,dst2``) and ``weight/`` (``src<TAB>1``)
    under ``output``; returns ``(src, dsts, score)`` with score 1 per source.
    """
    adjacency = G.adjacency_lists(G.distinct_edges(edges_of(spark, tables_dir)))
    write_graph(adjacency, output or work_path(spark, "graph_building"))
    return adjacency.select("src", "dsts", F.lit(1.0).alias("score"))


GRAPH_BUILDING_SQL = f"""
SELECT src, list_sort(list(dst)) AS dsts, 1.0::DOUBLE AS score FROM ({EDGES_SQL}) GROUP BY src
"""


def weighted_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges weighted by the number of distinct retweets, with first and last collection time."""
    tweets = read_tweets(spark, tables_dir)
    rows = tweets.where(is_retweet() & retweeter().isNotNull() & author().isNotNull())
    return rows.groupBy(retweeter().alias("src"), author().alias("dst")).agg(
        F.count_distinct("id").alias("retweets"),
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
    )


WEIGHTED_EDGES_SQL = """
SELECT "user".screen_name AS src, retweeted_status.user.screen_name AS dst,
       count(DISTINCT id) AS retweets, min(collected_at) AS first_seen, max(collected_at) AS last_seen
FROM tweets
WHERE retweeted_status IS NOT NULL AND "user".screen_name IS NOT NULL
  AND retweeted_status.user.screen_name IS NOT NULL
GROUP BY 1, 2
"""


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vertices have each in- and out-degree in the distinct graph."""
    return G.degree_histogram(edges_of(spark, tables_dir))


_DEGREES_SQL = f"""
WITH e AS ({EDGES_SQL}),
v AS (SELECT src AS name FROM e UNION SELECT dst FROM e),
o AS (SELECT src AS name, count(*) AS d FROM e GROUP BY 1),
i AS (SELECT dst AS name, count(*) AS d FROM e GROUP BY 1)
SELECT v.name AS screen_name, CAST(coalesce(i.d, 0) AS BIGINT) AS in_degree,
       CAST(coalesce(o.d, 0) AS BIGINT) AS out_degree
FROM v LEFT JOIN o USING (name) LEFT JOIN i USING (name)
"""

DEGREE_HISTOGRAM_SQL = f"""
WITH d AS ({_DEGREES_SQL})
SELECT 'in' AS kind, in_degree AS degree, count(*) AS vertices FROM d GROUP BY 2
UNION ALL
SELECT 'out' AS kind, out_degree AS degree, count(*) AS vertices FROM d GROUP BY 2
"""


def mutual_retweet_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of users who retweeted each other."""
    return G.mutual_pairs(edges_of(spark, tables_dir))


MUTUAL_PAIRS_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT a.src AS user_a, a.dst AS user_b
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""


def self_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who retweeted their own tweets, with distinct retweets and originals."""
    tweets = read_tweets(spark, tables_dir)
    rows = tweets.where(is_retweet() & retweeter().isNotNull() & (retweeter() == author()))
    return rows.groupBy(retweeter().alias("screen_name")).agg(
        F.count_distinct("id").alias("retweets"),
        F.count_distinct(rt()["id"]).alias("originals"),
    )


SELF_RETWEETS_SQL = """
SELECT "user".screen_name AS screen_name, count(DISTINCT id) AS retweets,
       count(DISTINCT retweeted_status.id) AS originals
FROM tweets
WHERE retweeted_status IS NOT NULL AND "user".screen_name IS NOT NULL
  AND "user".screen_name = retweeted_status.user.screen_name
GROUP BY 1
"""


def dangling_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retweeted users who never retweet anyone, with their in-degree."""
    return G.dangling_vertices(edges_of(spark, tables_dir))


DANGLING_AUTHORS_SQL = f"""
SELECT screen_name, in_degree FROM ({_DEGREES_SQL}) WHERE out_degree = 0
"""


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row size summary of the distinct retweet graph."""
    return G.graph_summary(edges_of(spark, tables_dir))


GRAPH_SUMMARY_SQL = f"""
WITH d AS ({_DEGREES_SQL}), e AS ({EDGES_SQL})
SELECT (SELECT count(*) FROM d) AS vertices,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM d WHERE out_degree = 0) AS no_out,
       (SELECT count(*) FROM d WHERE in_degree = 0) AS no_in,
       (SELECT count(*) FROM tweets WHERE retweeted_status IS NOT NULL
          AND "user".screen_name IS NOT NULL
          AND retweeted_status.user.screen_name IS NOT NULL) AS retweet_rows
"""


def top_retweeters(spark: SparkSession, tables_dir: str, k: int = R.DEFAULT_K) -> DataFrame:
    """The ``k`` users who retweeted the most distinct authors."""
    degrees = G.out_degrees(edges_of(spark, tables_dir)).select(
        F.col("src").alias("screen_name"), F.col("out_degree").alias("authors_retweeted")
    )
    return R.ranked_top_k(degrees, R.by_total("authors_retweeted"), k).select(
        F.col("rank").cast("int"), "screen_name", "authors_retweeted"
    )


TOP_RETWEETERS_SQL = f"""
WITH o AS (SELECT src AS screen_name, count(*) AS authors_retweeted FROM ({EDGES_SQL}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY authors_retweeted DESC, screen_name) AS INTEGER) AS rank,
       screen_name, authors_retweeted
FROM o ORDER BY authors_retweeted DESC, screen_name LIMIT 20
"""


def retweeter_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: distinct retweeters and distinct retweets."""
    tweets = read_tweets(spark, tables_dir)
    rows = tweets.where(is_retweet() & author().isNotNull())
    return rows.groupBy(author().alias("screen_name")).agg(
        F.count_distinct(retweeter()).alias("retweeters"),
        F.count_distinct("id").alias("retweets"),
    )


RETWEETER_REACH_SQL = """
SELECT retweeted_status.user.screen_name AS screen_name,
       count(DISTINCT "user".screen_name) AS retweeters, count(DISTINCT id) AS retweets
FROM tweets
WHERE retweeted_status IS NOT NULL AND retweeted_status.user.screen_name IS NOT NULL
GROUP BY 1
"""


def watchlist_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct retweet edges with both ends on the watchlists."""
    names = watchlist_names(spark, tables_dir)
    return G.induced_subgraph(G.distinct_edges(edges_of(spark, tables_dir)), names)


WATCHLIST_SUBGRAPH_SQL = f"""
WITH n AS ({READ_NAMES_SQL})
SELECT src, dst FROM ({EDGES_SQL})
WHERE src IN (SELECT screen_name FROM n) AND dst IN (SELECT screen_name FROM n)
"""


def follower_weighted_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author, how many followers the users who retweeted them have in total.

    Counts each distinct retweeter once, with the largest ``followers_count``
    seen for them among the author's retweets; the author's own self-retweets
    count like any other.  Both levels are partial aggregates, so a hot
    author's retweeters are reduced per task before the shuffle.
    """
    tweets = read_tweets(spark, tables_dir)
    rows = tweets.where(is_retweet() & author().isNotNull() & retweeter().isNotNull())
    per_retweeter = rows.groupBy(author().alias("screen_name"), retweeter().alias("_r")).agg(
        F.max("user.followers_count").alias("_f")
    )
    return per_retweeter.groupBy("screen_name").agg(
        F.count("*").alias("retweeters"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("follower_reach"),
    )


FOLLOWER_WEIGHTED_REACH_SQL = """
WITH r AS (
  SELECT retweeted_status.user.screen_name AS screen_name, "user".screen_name AS r,
         max("user".followers_count) AS f
  FROM tweets
  WHERE retweeted_status IS NOT NULL AND retweeted_status.user.screen_name IS NOT NULL
    AND "user".screen_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT screen_name, count(*) AS retweeters, CAST(coalesce(sum(f), 0) AS BIGINT) AS follower_reach
FROM r GROUP BY 1
"""

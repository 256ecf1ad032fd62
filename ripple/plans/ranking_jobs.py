"""Ranking jobs and reports over a folder of tables.

Each public function takes ``(spark, tables_dir, ...)`` and returns the
result DataFrame; jobs that must also write files take their output
locations as arguments and, when none is given, write under a fresh folder in
the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.timeparse import status_time, utc_date, week_start
from ripple.operators import ranking as R
from ripple.operators.common import cut_lineage, global_row_number, group_row_number
from ripple.operators.retweets import (
    author,
    rt,
    counted_rows,
    filter_past_month,
    filter_topic,
    retweet_observations,
)
from ripple.session import work_path
from ripple.sources import textformats as TF
from ripple.sources.tables import read_lines, read_tweets
from ripple.sources.writers import tab_lines, write_lines, write_ranking

_log = logging.getLogger(__name__)

# Parameters of the headline "big data, past month" ranking.
TOPIC_KEYWORDS = ["big data"]
TOPIC_AS_OF = datetime(2024, 3, 25, 0, 0, 0, tzinfo=timezone.utc)
TOPIC_MONTHS = 1


# ------------------------------------------------------------------ the ranking


def rank_to_files(spark: SparkSession, tweets: DataFrame, intermediate: str, output: str,
                  k: int = R.DEFAULT_K) -> DataFrame:
    """The two-stage ranking: partial rankings, then the global top ``k``.

    Stage one writes every author's total as ``name<TAB>total`` lines to
    ``intermediate``; the totals are grouped by author, so each file is
    complete for the authors it holds.  Stage two ranks the same totals, which
    were kept aside: a name with white space would not survive the text form.
    The top ``k`` are written as one file in rank order.
    """
    totals = cut_lineage(R.author_totals(tweets))
    write_lines(tab_lines(totals, ["screen_name", "total_retweets"]), intermediate)
    top = R.ranked_top_k(totals, R.by_total(), k).select(
        F.col("rank").cast("int"), "screen_name", "total_retweets"
    )
    write_ranking(top, output)
    return top


def retweet_ranking_job(spark: SparkSession, tables_dir: str, intermediate: str | None = None,
                        output: str | None = None, k: int = R.DEFAULT_K) -> DataFrame:
    """Rank authors by retweets and write the top ``k``.

    An author's total is the sum over their original tweets of the highest
    retweet counter observed for that tweet.  Writes partial rankings to
    ``intermediate`` and the final ranking to ``output``.
    """
    base = work_path(spark, "retweet_ranking") if not (intermediate and output) else None
    intermediate = intermediate or f"{base}/partials"
    output = output or f"{base}/ranking"
    return rank_to_files(spark, read_tweets(spark, tables_dir), intermediate, output, k)


def top_influencers(spark: SparkSession, tables_dir: str, k: int = R.DEFAULT_K) -> DataFrame:
    """The top ``k`` authors by retweet total, without writing files."""
    return R.top_influencers(read_tweets(spark, tables_dir), k)


RETWEET_RANKING_SQL = """
WITH obs AS (
  SELECT retweeted_status.user.screen_name AS screen_name,
         retweeted_status.id AS tweet_id,
         retweeted_status.retweet_count AS retweet_count
  FROM tweets
  WHERE retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
    AND retweeted_status.retweet_count IS NOT NULL
    AND retweeted_status.user.screen_name IS NOT NULL
), per_tweet AS (
  SELECT screen_name, tweet_id, max(retweet_count) AS m FROM obs GROUP BY 1, 2
), totals AS (
  SELECT screen_name, CAST(sum(m) AS BIGINT) AS total_retweets FROM per_tweet GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_retweets DESC, screen_name) AS INTEGER) AS rank,
       screen_name, total_retweets
FROM totals ORDER BY total_retweets DESC, screen_name LIMIT 20
"""


def final_ranking_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                      k: int = R.DEFAULT_K) -> DataFrame:
    """Merge partial ranking files into totals and write the global top ``k``.

    Lines that do not parse are dropped and counted; the count is logged
    with the result, never raised.
    """
    lines = read_lines(spark, tables_dir, "ranking_lines")
    output = output or work_path(spark, "final_ranking") + "/ranking"
    top = R.ranked_top_k(R.merge_rankings(TF.read_rankings(lines)), R.by_total(), k).select(
        F.col("rank").cast("int"), "screen_name", "total_retweets"
    )
    write_ranking(top, output)
    dropped = TF.ranking_rejects(lines).count()
    _log.warning("final ranking written to %s; %d unreadable lines dropped", output, dropped)
    return top


def read_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed partial-ranking lines."""
    return TF.read_rankings(read_lines(spark, tables_dir, "ranking_lines"))


READ_RANKINGS_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         string_split_regex(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '\\s+') AS tok,
         regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS s
  FROM ranking_lines
)
SELECT file_name, line_no, tok[1] AS screen_name, TRY_CAST(tok[2] AS BIGINT) AS total_retweets
FROM t
WHERE s <> '' AND len(tok) >= 2 AND regexp_full_match(tok[2], '[+-]?[0-9]+')
  AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL
"""


def ranking_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial-ranking lines that cannot be read, with the reason."""
    return TF.ranking_rejects(read_lines(spark, tables_dir, "ranking_lines"))


def merge_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per name over all partial ranking files."""
    return R.merge_rankings(TF.read_rankings(read_lines(spark, tables_dir, "ranking_lines")))


MERGE_RANKINGS_SQL = f"""
SELECT screen_name, CAST(sum(total_retweets) AS BIGINT) AS total_retweets
FROM ({READ_RANKINGS_SQL}) GROUP BY screen_name
"""

FINAL_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_retweets DESC, screen_name) AS INTEGER) AS rank,
       screen_name, total_retweets
FROM ({MERGE_RANKINGS_SQL}) ORDER BY total_retweets DESC, screen_name LIMIT 20
"""


# ------------------------------------------------------------ the SQL form


def ranking_sql_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                    k: int = R.DEFAULT_K) -> DataFrame:
    """The ranking in its SQL form: per author and original text, with the outer counter."""
    top = R.top_influencers_by_text(read_tweets(spark, tables_dir), k)
    output = output or work_path(spark, "ranking_sql") + "/ranking"
    write_lines(
        top.select(
            "rank",
            F.concat_ws(
                "\t",
                F.coalesce("retweeted_screen_name", F.lit("")),
                F.coalesce(F.col("total_retweets").cast("string"), F.lit("")),
                F.col("tweet_count").cast("string"),
            ).alias("value"),
        ),
        output,
        single_file=True,
        order_by=["rank"],
    )
    return top


RANKING_SQL_JOB_SQL = """
WITH t AS (
  SELECT retweeted_status.user.screen_name AS retweeted_screen_name,
         retweeted_status.text AS text, max(retweet_count) AS retweets
  FROM tweets GROUP BY 1, 2
), g AS (
  SELECT retweeted_screen_name, CAST(sum(retweets) AS BIGINT) AS total_retweets,
         count(*) AS tweet_count
  FROM t GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_retweets DESC NULLS LAST,
                               retweeted_screen_name ASC NULLS LAST) AS INTEGER) AS rank,
       retweeted_screen_name, total_retweets, tweet_count
FROM g ORDER BY total_retweets DESC NULLS LAST, retweeted_screen_name ASC NULLS LAST LIMIT 20
"""


def text_vs_id_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author, the by-text total beside the by-id total."""
    tweets = read_tweets(spark, tables_dir)
    by_id = R.author_totals(tweets).select(
        "screen_name", F.col("total_retweets").alias("total_by_id"), "originals"
    )
    by_text = (
        R.totals_by_text(R.max_retweets_per_text(tweets.where(author().isNotNull())))
        .select(
            F.col("retweeted_screen_name").alias("screen_name"),
            F.col("total_retweets").alias("total_by_text"),
            F.col("tweet_count").alias("texts"),
        )
    )
    return by_text.join(by_id, "screen_name", "left").select(
        "screen_name",
        "total_by_id",
        F.coalesce("originals", F.lit(0)).cast("bigint").alias("originals"),
        "total_by_text",
        "texts",
    )


TEXT_VS_ID_TOTALS_SQL = """
WITH per_tweet AS (
  SELECT retweeted_status.user.screen_name AS screen_name, retweeted_status.id AS tweet_id,
         max(retweeted_status.retweet_count) AS m
  FROM tweets
  WHERE retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
    AND retweeted_status.retweet_count IS NOT NULL
    AND retweeted_status.user.screen_name IS NOT NULL
  GROUP BY 1, 2
), by_id AS (
  SELECT screen_name, CAST(sum(m) AS BIGINT) AS total_by_id, count(*) AS originals
  FROM per_tweet GROUP BY 1
), per_text AS (
  SELECT retweeted_status.user.screen_name AS screen_name, retweeted_status.text AS text,
         max(retweet_count) AS m
  FROM tweets WHERE retweeted_status.user.screen_name IS NOT NULL GROUP BY 1, 2
), by_text AS (
  SELECT screen_name, CAST(sum(m) AS BIGINT) AS total_by_text, count(*) AS texts
  FROM per_text GROUP BY 1
)
SELECT t.screen_name, i.total_by_id, CAST(coalesce(i.originals, 0) AS BIGINT) AS originals,
       t.total_by_text, t.texts
FROM by_text t LEFT JOIN by_id i USING (screen_name)
"""


# ------------------------------------------------------------ time and topic


def topic_month_tweets(tweets: DataFrame, as_of: datetime = TOPIC_AS_OF,
                       months: int = TOPIC_MONTHS,
                       keywords: list[str] | None = None) -> DataFrame:
    """Statuses posted in the month before ``as_of`` whose original mentions the topic."""
    return filter_topic(filter_past_month(tweets, as_of, months), keywords or TOPIC_KEYWORDS)


def topic_month_ranking_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                            as_of: datetime = TOPIC_AS_OF, months: int = TOPIC_MONTHS,
                            keywords: list[str] | None = None,
                            k: int = R.DEFAULT_K) -> DataFrame:
    """Top ``k`` topic influencers over the month before ``as_of``; writes the ranking."""
    tweets = topic_month_tweets(read_tweets(spark, tables_dir), as_of, months, keywords)
    top = R.top_influencers(tweets, k)
    output = output or work_path(spark, "topic_month_ranking") + "/ranking"
    write_ranking(top, output)
    return top


STATUS_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} "
    "\\+0000 [0-9]{{4}}') THEN try_strptime({c}, '%a %b %d %H:%M:%S +0000 %Y') END"
)

TOPIC_MONTH_RANKING_SQL = """
WITH f AS (
  SELECT * FROM tweets
  WHERE {posted} > TIMESTAMP '2024-02-25 00:00:00'
    AND {posted} <= TIMESTAMP '2024-03-25 00:00:00'
    AND retweeted_status IS NOT NULL AND contains(lower(retweeted_status.text), 'big data')
), per_tweet AS (
  SELECT retweeted_status.user.screen_name AS screen_name, retweeted_status.id AS tweet_id,
         max(retweeted_status.retweet_count) AS m
  FROM f
  WHERE retweeted_status.id IS NOT NULL AND retweeted_status.retweet_count IS NOT NULL
    AND retweeted_status.user.screen_name IS NOT NULL
  GROUP BY 1, 2
), totals AS (
  SELECT screen_name, CAST(sum(m) AS BIGINT) AS total_retweets FROM per_tweet GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_retweets DESC, screen_name) AS INTEGER) AS rank,
       screen_name, total_retweets
FROM totals ORDER BY total_retweets DESC, screen_name LIMIT 20
""".replace("{posted}", STATUS_TIME_SQL.format(c="created_at"))


def filter_past_month_report(spark: SparkSession, tables_dir: str,
                             as_of: datetime = TOPIC_AS_OF, months: int = TOPIC_MONTHS) -> DataFrame:
    """Sightings posted in the month before ``as_of``, flattened."""
    kept = filter_past_month(read_tweets(spark, tables_dir), as_of, months)
    return kept.select(
        "id",
        status_time("created_at").alias("created_at"),
        F.col("user.screen_name").alias("screen_name"),
        rt()["id"].alias("rt_id"),
        rt()["retweet_count"].alias("rt_retweet_count"),
    )


FILTER_PAST_MONTH_SQL = """
SELECT id, {posted} AS created_at, "user".screen_name AS screen_name,
       retweeted_status.id AS rt_id, retweeted_status.retweet_count AS rt_retweet_count
FROM tweets
WHERE {posted} > TIMESTAMP '2024-02-25 00:00:00' AND {posted} <= TIMESTAMP '2024-03-25 00:00:00'
""".replace("{posted}", STATUS_TIME_SQL.format(c="created_at"))


def filter_topic_report(spark: SparkSession, tables_dir: str,
                        keywords: list[str] | None = None) -> DataFrame:
    """Retweets whose original text mentions a topic keyword, flattened."""
    kept = filter_topic(read_tweets(spark, tables_dir), keywords or TOPIC_KEYWORDS)
    return kept.select(
        "id",
        F.col("user.screen_name").alias("screen_name"),
        rt()["id"].alias("rt_id"),
        author().alias("rt_screen_name"),
        rt()["text"].alias("rt_text"),
    )


FILTER_TOPIC_SQL = """
SELECT id, "user".screen_name AS screen_name, retweeted_status.id AS rt_id,
       retweeted_status.user.screen_name AS rt_screen_name, retweeted_status.text AS rt_text
FROM tweets
WHERE retweeted_status IS NOT NULL AND contains(lower(retweeted_status.text), 'big data')
"""


# ------------------------------------------------------------- simple reports


def peak_retweets_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's single highest observed counter."""
    return R.peak_retweets_per_user(retweet_observations(read_tweets(spark, tables_dir)))


COUNTED_SQL = """
SELECT * FROM tweets
WHERE retweeted_status IS NOT NULL AND retweeted_status.id IS NOT NULL
  AND retweeted_status.retweet_count IS NOT NULL AND retweeted_status.user.screen_name IS NOT NULL
"""

PEAK_RETWEETS_SQL = f"""
SELECT retweeted_status.user.screen_name AS screen_name,
       max(retweeted_status.retweet_count) AS peak_retweets
FROM ({COUNTED_SQL}) GROUP BY 1
"""


def order_within_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's observations numbered newest original first (secondary sort).

    Numbered with :func:`group_row_number`, so an author with a large share
    of all sightings is spread over many tasks.  Identical observations are
    interchangeable, so ties among them need no further order.
    """
    obs = retweet_observations(read_tweets(spark, tables_dir))
    numbered = group_row_number(
        obs, ["screen_name"], [F.col("tweet_id").desc(), F.col("retweet_count").desc()]
    )
    return numbered.select("screen_name", "position", "tweet_id", "retweet_count")


ORDER_WITHIN_KEY_SQL = f"""
SELECT retweeted_status.user.screen_name AS screen_name,
       CAST(row_number() OVER (PARTITION BY retweeted_status.user.screen_name
                               ORDER BY retweeted_status.id DESC,
                                        retweeted_status.retweet_count DESC) AS INTEGER) AS position,
       retweeted_status.id AS tweet_id, retweeted_status.retweet_count AS retweet_count
FROM ({COUNTED_SQL})
"""


def top_authors_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most retweeted authors of each posting day (that day's sightings only)."""
    tweets = read_tweets(spark, tables_dir)
    return R.top_influencers_per_group(
        tweets, utc_date(status_time("created_at")), "day", k
    ).select("day", "position", "screen_name", "total_retweets")


def _per_group_sql(group_expr: str, group_name: str, k: int, rank_name: str) -> str:
    return f"""
WITH c AS (
  SELECT {group_expr} AS g, retweeted_status.user.screen_name AS screen_name,
         retweeted_status.id AS tweet_id, retweeted_status.retweet_count AS rc
  FROM ({COUNTED_SQL})
), c2 AS (SELECT * FROM c WHERE g IS NOT NULL),
per_tweet AS (SELECT g, screen_name, tweet_id, max(rc) AS m FROM c2 GROUP BY 1, 2, 3),
totals AS (SELECT g, screen_name, CAST(sum(m) AS BIGINT) AS total_retweets FROM per_tweet GROUP BY 1, 2),
ranked AS (
  SELECT g, CAST(row_number() OVER (PARTITION BY g ORDER BY total_retweets DESC, screen_name)
                 AS INTEGER) AS pos, screen_name, total_retweets FROM totals
)
SELECT g AS {group_name}, pos AS {rank_name}, screen_name, total_retweets
FROM ranked WHERE pos <= {k}
"""


_POSTED_DAY_SQL = "CAST(" + STATUS_TIME_SQL.format(c="created_at") + " AS DATE)"

TOP_AUTHORS_PER_DAY_SQL = _per_group_sql(_POSTED_DAY_SQL, "day", 3, "position")


def weekly_top_influencers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most retweeted authors of each calendar week (Monday start)."""
    tweets = read_tweets(spark, tables_dir)
    week = week_start(utc_date(status_time("created_at")))
    return R.top_influencers_per_group(tweets, week, "week_start", k, "rank").select(
        "week_start", "rank", "screen_name", "total_retweets"
    )


WEEKLY_TOP_INFLUENCERS_SQL = _per_group_sql(
    f"CAST(date_trunc('week', {_POSTED_DAY_SQL}) AS DATE)", "week_start", 10, "rank"
)


def top_influencers_per_language(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most retweeted authors within each status language."""
    tweets = read_tweets(spark, tables_dir)
    return R.top_influencers_per_group(tweets, F.col("lang"), "lang", k).select(
        "lang", "position", "screen_name", "total_retweets"
    )


TOP_INFLUENCERS_PER_LANGUAGE_SQL = _per_group_sql("lang", "lang", 5, "position")


def top_originals(spark: SparkSession, tables_dir: str, k: int = R.DEFAULT_K) -> DataFrame:
    """The ``k`` original tweets with the highest observed counter.

    Texts are fetched for these ``k`` only, so that ranking sorts and shuffles none.
    """
    rows = counted_rows(read_tweets(spark, tables_dir)).select(
        author().alias("screen_name"), rt()["id"].alias("tweet_id"),
        rt()["retweet_count"].alias("retweets"), rt()["text"].alias("text"))
    key = ["screen_name", "tweet_id"]
    per_tweet = rows.groupBy(*key).agg(
        F.max("retweets").alias("max_retweets"), F.count("*").alias("sightings"))
    order = [F.col("max_retweets").desc(), F.col("tweet_id").asc(), F.col("screen_name").asc()]
    top = R.ranked_top_k(per_tweet, order, k)
    texts = rows.select(*key, "text").join(F.broadcast(top), key)
    return texts.groupBy(*top.columns).agg(F.max("text").alias("text")).orderBy("rank").select(
        F.col("rank").cast("int"), "tweet_id", "screen_name", "max_retweets", "sightings", "text"
    )


TOP_ORIGINALS_SQL = f"""
WITH p AS (
  SELECT retweeted_status.user.screen_name AS screen_name, retweeted_status.id AS tweet_id,
         max(retweeted_status.retweet_count) AS max_retweets, count(*) AS sightings,
         max(retweeted_status.text) AS text
  FROM ({COUNTED_SQL}) GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY max_retweets DESC, tweet_id, screen_name) AS INTEGER) AS rank,
       tweet_id, screen_name, max_retweets, sightings, text
FROM p ORDER BY max_retweets DESC, tweet_id, screen_name LIMIT 20
"""


def author_tweet_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author's originals ranked by highest counter, with each one's share of the total.

    The per-author total is a partial aggregate joined back by author, and
    the numbering uses :func:`group_row_number`, so neither step puts a
    prolific author's originals in one task.
    """
    per_tweet = R.max_retweets_per_tweet(retweet_observations(read_tweets(spark, tables_dir)))
    totals = per_tweet.groupBy("screen_name").agg(F.sum("retweets").alias("_total"))
    numbered = group_row_number(
        per_tweet, ["screen_name"], [F.col("retweets").desc(), F.col("tweet_id").desc()]
    )
    return numbered.join(totals, "screen_name").select(
        "screen_name",
        "tweet_id",
        F.col("retweets").alias("max_retweets"),
        "position",
        F.when(F.col("_total") != 0, F.col("retweets") / F.col("_total")).alias("share"),
    )


AUTHOR_TWEET_RANKS_SQL = f"""
WITH p AS (
  SELECT retweeted_status.user.screen_name AS screen_name, retweeted_status.id AS tweet_id,
         max(retweeted_status.retweet_count) AS max_retweets
  FROM ({COUNTED_SQL}) GROUP BY 1, 2
)
SELECT screen_name, tweet_id, max_retweets,
       CAST(row_number() OVER (PARTITION BY screen_name ORDER BY max_retweets DESC, tweet_id DESC)
            AS INTEGER) AS position,
       CASE WHEN sum(max_retweets) OVER (PARTITION BY screen_name) <> 0
            THEN max_retweets / sum(max_retweets) OVER (PARTITION BY screen_name) END AS share
FROM p
"""


def shared_text_originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts an author published under more than one original id."""
    tweets = read_tweets(spark, tables_dir)
    rows = tweets.where(
        rt().isNotNull() & author().isNotNull() & rt()["id"].isNotNull() & rt()["text"].isNotNull()
    )
    return (
        rows.groupBy(author().alias("screen_name"), rt()["text"].alias("text"))
        .agg(
            F.count_distinct(rt()["id"]).alias("originals"),
            F.max(rt()["retweet_count"]).alias("max_retweets"),
        )
        .where(F.col("originals") >= 2)
    )


SHARED_TEXT_ORIGINALS_SQL = """
SELECT retweeted_status.user.screen_name AS screen_name, retweeted_status.text AS text,
       count(DISTINCT retweeted_status.id) AS originals,
       max(retweeted_status.retweet_count) AS max_retweets
FROM tweets
WHERE retweeted_status IS NOT NULL AND retweeted_status.user.screen_name IS NOT NULL
  AND retweeted_status.id IS NOT NULL AND retweeted_status.text IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT retweeted_status.id) >= 2
"""


# ---------------------------------------------------------------- watchlists


def watchlist_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of names on the hand-kept watchlists."""
    return TF.read_names(read_lines(spark, tables_dir, "watchlist_lines"))


READ_NAMES_SQL = """
SELECT DISTINCT regexp_extract(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '^(\\S+)', 1) AS screen_name
FROM watchlist_lines
WHERE regexp_replace(value, '^\\s+|\\s+$', '', 'g') <> ''
"""


def watchlist_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retweet totals for every watchlisted name, 0 for names never retweeted."""
    names = watchlist_names(spark, tables_dir)
    totals = R.author_totals(read_tweets(spark, tables_dir))
    joined = names.join(totals, "screen_name", "left").select(
        "screen_name",
        F.coalesce("total_retweets", F.lit(0)).cast("bigint").alias("total_retweets"),
        F.coalesce("originals", F.lit(0)).cast("bigint").alias("originals"),
    )
    return global_row_number(joined, R.by_total()).select(
        "rank", "screen_name", "total_retweets", "originals"
    )


WATCHLIST_RANKING_SQL = f"""
WITH names AS ({READ_NAMES_SQL}),
per_tweet AS (
  SELECT retweeted_status.user.screen_name AS screen_name, retweeted_status.id AS tweet_id,
         max(retweeted_status.retweet_count) AS m
  FROM ({COUNTED_SQL}) GROUP BY 1, 2
), totals AS (
  SELECT screen_name, CAST(sum(m) AS BIGINT) AS total_retweets, count(*) AS originals
  FROM per_tweet GROUP BY 1
), j AS (
  SELECT n.screen_name, CAST(coalesce(t.total_retweets, 0) AS BIGINT) AS total_retweets,
         CAST(coalesce(t.originals, 0) AS BIGINT) AS originals
  FROM names n LEFT JOIN totals t USING (screen_name)
)
SELECT CAST(row_number() OVER (ORDER BY total_retweets DESC, screen_name) AS INTEGER) AS rank,
       screen_name, total_retweets, originals
FROM j
"""


def top_influencers_by_source_file(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most retweeted authors within each landing file's statuses.

    Comparing the per-file rankings shows collectors that over- or
    under-deliver an author.  Totals are computed within each file only.
    """
    tweets = read_tweets(spark, tables_dir)
    return R.top_influencers_per_group(tweets, F.col("source_file"), "source_file", k).select(
        "source_file", "position", "screen_name", "total_retweets"
    )


TOP_INFLUENCERS_BY_SOURCE_FILE_SQL = _per_group_sql("source_file", "source_file", 5, "position")

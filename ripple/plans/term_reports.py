"""What people talk about: terms whose use rises suddenly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.functions.timeparse import status_time, utc_date
from ripple.operators.retweets import retweeter, rt
from ripple.plans.network_jobs import LINK
from ripple.plans.ranking_jobs import STATUS_TIME_SQL
from ripple.sources.tables import read_tweets

# A term is a run of letters, marks and decimal digits.
TERM = r"[\p{L}\p{M}\p{Nd}]+"
DAYS_BEFORE = 7


def trending_terms_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms of each day that most exceed what the week before led to expect.

    A term's use is the number of users with it in a status they posted or passed on.  The
    expected use is the term's share of all active users in the seven days before, applied
    to today's; the excess is measured against the square root of that.
    """
    text = F.when(rt().isNotNull(), rt()["text"]).otherwise(F.col("text"))
    posts = read_tweets(spark, tables_dir).select(
        utc_date(status_time("created_at")).alias("day"), retweeter().alias("name"), text.alias("text")).dropna(subset=["day", "name"])
    terms = F.regexp_extract_all(F.regexp_replace("text", LINK, " "), F.lit(TERM), F.lit(0))
    used = posts.select("day", "name", F.explode(F.array_distinct(F.transform(terms, F.lower))).alias("term"))
    users = used.distinct().groupBy("day", "term").agg(F.count("*").alias("users"))
    active = posts.select("day", "name").distinct().groupBy("day").agg(F.count("*").alias("active"))

    def week_before(*keys: F.Column | str) -> Window:
        return Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)

    # One row per calendar day, so a single task can hold them all.
    days = active.withColumn("active_before", F.sum("active").over(week_before(F.lit(0)))).where("active_before > 0")
    before = F.coalesce(F.sum("users").over(week_before("term")), F.lit(0))
    scored = users.withColumn("before", before).join(F.broadcast(days), "day").withColumn(
        "expected", F.col("active").cast("double") * F.col("before") / F.col("active_before")).withColumn(
        "score", (F.col("users") - F.col("expected")) / F.sqrt(F.col("expected") + 1))
    best = Window.partitionBy("day").orderBy(F.desc("score"), "term")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "day", "position", "term", "users", "expected", "score")


TRENDING_TERMS_SQL = """
WITH p AS (
  SELECT CAST({posted} AS DATE) AS day, "user".screen_name AS name,
         CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.text ELSE text END AS text
  FROM tweets WHERE "user".screen_name IS NOT NULL AND {posted} IS NOT NULL
),
u AS (
  SELECT day, term, count(DISTINCT name) AS users FROM (
    SELECT day, name, lower(unnest(regexp_extract_all(
      regexp_replace(text, 'https?://[^\\x00-\\x20]*', ' ', 'g'), '[\\p{L}\\p{M}\\p{Nd}]+'))) AS term FROM p)
  GROUP BY 1, 2
),
a AS (SELECT day, count(DISTINCT name) AS active FROM p GROUP BY 1),
d AS (SELECT x.day, x.active, sum(y.active) AS before FROM a x JOIN a y ON y.day BETWEEN x.day - 7 AND x.day - 1
      GROUP BY 1, 2),
b AS (SELECT x.day, x.term, x.users, coalesce(sum(y.users), 0) AS before FROM u x
      LEFT JOIN u y ON y.term = x.term AND y.day BETWEEN x.day - 7 AND x.day - 1 GROUP BY 1, 2, 3),
e AS (SELECT b.day, term, users, d.active::DOUBLE * b.before::DOUBLE / d.before::DOUBLE AS expected
      FROM b JOIN d ON b.day = d.day),
s AS (SELECT *, (users - expected) / sqrt(expected + 1) AS score FROM e)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, term) AS position, term, users, expected, score
FROM s QUALIFY position <= 10
""".replace("{posted}", STATUS_TIME_SQL.format(c="created_at"))

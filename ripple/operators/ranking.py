"""Retweet rankings: per-tweet maxima, per-author totals, top-K.

The counter carried by a retweet is a cumulative snapshot of the original's
retweet count, so an author's influence is the *sum over their originals of
the highest counter ever seen*; counting rows or summing raw counters is
wrong.  Both grouping levels are ordinary hash aggregates with map-side
partial aggregation, so a hot author or a hot original is collapsed before
the shuffle; top-K is a ``TakeOrderedAndProject`` (global) or a window with a
group limit (per group), both of which keep at most K rows per partition
before anything is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.operators.retweets import author, rt, is_counted, retweet_observations

DEFAULT_K = 20


# ----------------------------------------------------------------- aggregations


def max_retweets_per_tweet(observations: DataFrame) -> DataFrame:
    """Highest observed counter per ``(screen_name, tweet_id)``."""
    return observations.groupBy("screen_name", "tweet_id").agg(
        F.max("retweet_count").alias("retweets")
    )


def total_retweets_per_user(per_tweet: DataFrame) -> DataFrame:
    """Sum of per-tweet maxima per author, with the number of originals counted."""
    return per_tweet.groupBy("screen_name").agg(
        F.sum("retweets").cast("bigint").alias("total_retweets"),
        F.count("*").alias("originals"),
    )


def author_totals(tweets: DataFrame) -> DataFrame:
    """``(screen_name, total_retweets, originals)`` for every author with a counted row."""
    return total_retweets_per_user(max_retweets_per_tweet(retweet_observations(tweets)))


def peak_retweets_per_user(observations: DataFrame) -> DataFrame:
    """Each author's single highest observed counter."""
    return observations.groupBy("screen_name").agg(
        F.max("retweet_count").alias("peak_retweets")
    )


def max_retweets_per_text(tweets: DataFrame) -> DataFrame:
    """Highest *outer* counter per ``(author, original text)``; non-retweets form one null group."""
    return tweets.groupBy(
        author().alias("retweeted_screen_name"), rt()["text"].alias("text")
    ).agg(F.max("retweet_count").alias("retweets"))


def totals_by_text(per_text: DataFrame) -> DataFrame:
    """Per author: sum of per-text maxima and the number of distinct texts."""
    return per_text.groupBy("retweeted_screen_name").agg(
        F.sum("retweets").cast("bigint").alias("total_retweets"),
        F.count("*").alias("tweet_count"),
    )


def merge_rankings(*rankings: DataFrame) -> DataFrame:
    """Sum partial ``(screen_name, total_retweets)`` rankings by name.

    Correct when no original tweet contributes to two partials; the ranking
    job guarantees that by writing each author to exactly one partial.
    """
    frames = [r.select("screen_name", "total_retweets") for r in rankings]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union.groupBy("screen_name").agg(
        F.sum("total_retweets").cast("bigint").alias("total_retweets")
    )


# ------------------------------------------------------------------------ top-K


def ranked_top_k(df: DataFrame, order: list[Column], k: int = DEFAULT_K,
                 rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows by ``order`` with a 1-based ``rank`` column.

    The limit runs first (``TakeOrderedAndProject``: a per-partition top-K,
    then one merge of at most ``k`` rows per partition), so numbering sees
    only ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    numbered = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(numbered))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    position_col: str = "position") -> DataFrame:
    """The ``k`` first rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` is planned as a window group limit that also runs
    before the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(
        F.col(position_col) <= k
    )


def order_within_key(df: DataFrame, keys: list[str], order: list[Column],
                     position_col: str = "position") -> DataFrame:
    """Number the rows of each key group in ``order`` (a secondary sort)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w))


def by_total(total_col: str = "total_retweets", name_col: str = "screen_name") -> list[Column]:
    """Ranking order: total descending, then name ascending (binary), nulls last."""
    return [F.col(total_col).desc_nulls_last(), F.col(name_col).asc_nulls_last()]


def top_influencers(tweets: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most retweeted authors: ``rank, screen_name, total_retweets``."""
    totals = author_totals(tweets)
    return ranked_top_k(totals, by_total(), k).select(
        F.col("rank").cast("int"), "screen_name", "total_retweets"
    )


def top_influencers_by_text(tweets: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ranking in its SQL form: grouped by author and original text, outer counter.

    ``SELECT author, sum(m), count(*) FROM (SELECT author, text, max(retweet_count) m
    FROM tweets GROUP BY author, text) GROUP BY author ORDER BY 2 DESC LIMIT k``, with
    non-retweets forming one null group.
    """
    totals = totals_by_text(max_retweets_per_text(tweets))
    return ranked_top_k(totals, by_total(name_col="retweeted_screen_name"), k).select(
        F.col("rank").cast("int"), "retweeted_screen_name", "total_retweets", "tweet_count"
    )


def top_influencers_per_group(tweets: DataFrame, group: Column, group_name: str,
                              k: int, position_col: str = "position") -> DataFrame:
    """Per-group ranking: totals computed within each group's rows only."""
    rows = tweets.where(is_counted() & group.isNotNull()).select(
        group.alias(group_name),
        author().alias("screen_name"),
        rt()["id"].alias("tweet_id"),
        rt()["retweet_count"].alias("retweet_count"),
    )
    per_tweet = rows.groupBy(group_name, "screen_name", "tweet_id").agg(
        F.max("retweet_count").alias("retweets")
    )
    totals = per_tweet.groupBy(group_name, "screen_name").agg(
        F.sum("retweets").cast("bigint").alias("total_retweets")
    )
    return top_k_per_group(totals, [group_name], by_total(), k, position_col).select(
        group_name, F.col(position_col).cast("int"), "screen_name", "total_retweets"
    )

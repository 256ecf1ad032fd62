"""Row-level views of the status table: retweets, counted sightings, edges, filters.

These are narrow projections and filters; Catalyst pushes them into the
Parquet scan, and only the nested fields they name are read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.functions.timeparse import months_before, status_time


def rt() -> Column:
    """The embedded original status."""
    return F.col("retweeted_status")


def author() -> Column:
    """The original's author name."""
    return F.col("retweeted_status.user.screen_name")


def retweeter() -> Column:
    """The posting user's name (the retweeter, for a retweet)."""
    return F.col("user.screen_name")


def is_retweet() -> Column:
    return rt().isNotNull()


def is_counted() -> Column:
    """A sighting that counts for the rankings: original id, counter and author known."""
    return (
        rt().isNotNull()
        & rt()["id"].isNotNull()
        & rt()["retweet_count"].isNotNull()
        & author().isNotNull()
    )


def filter_retweets(tweets: DataFrame) -> DataFrame:
    """Statuses that embed an original."""
    return tweets.where(is_retweet())


def counted_rows(tweets: DataFrame) -> DataFrame:
    """Statuses whose embedded original can be counted (all columns kept)."""
    return tweets.where(is_counted())


def retweet_observations(tweets: DataFrame) -> DataFrame:
    """One sighting of an original's counter per counted status.

    ``screen_name`` is the original's author, ``tweet_id`` its id and
    ``retweet_count`` the cumulative counter seen at that moment.
    """
    return counted_rows(tweets).select(
        author().alias("screen_name"),
        rt()["id"].alias("tweet_id"),
        rt()["retweet_count"].alias("retweet_count"),
    )


def retweet_edges(tweets: DataFrame) -> DataFrame:
    """Retweeter -> author for every retweet with both names; repeats and self-loops kept."""
    return tweets.where(is_retweet() & retweeter().isNotNull() & author().isNotNull()).select(
        retweeter().alias("src"), author().alias("dst")
    )


def with_posted_at(tweets: DataFrame, name: str = "posted_at") -> DataFrame:
    """Add the parsed outer posting time (null if not in the collector's form)."""
    return tweets.withColumn(name, status_time("created_at"))


def filter_past_month(tweets: DataFrame, as_of: datetime, months: int = 1) -> DataFrame:
    """Sightings posted in the calendar months ending at ``as_of`` (exclusive start).

    Rows without a parseable posting time are dropped; counters are untouched.
    """
    lower = months_before(as_of, months)
    upper = months_before(as_of, 0)
    posted = status_time("created_at")
    return tweets.where((posted > F.lit(lower)) & (posted <= F.lit(upper)))


def topic_match(keywords: list[str]) -> Column:
    """True when the original's lower-cased text contains any keyword."""
    text = F.lower(rt()["text"])
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | text.contains(kw.lower())
    return rt().isNotNull() & rt()["text"].isNotNull() & cond


def filter_topic(tweets: DataFrame, keywords: list[str]) -> DataFrame:
    """Retweets whose original text mentions any keyword, case-insensitively."""
    return tweets.where(topic_match(keywords))

"""Rankings, graph and scores on the small hand-built archive with known answers."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fixture import golden_lines, golden_tweets
from ripple.operators import graph as G
from ripple.operators import pagerank as PR
from ripple.operators import ranking as R
from ripple.operators.retweets import filter_past_month, retweet_edges, retweet_observations
from ripple.sources import status_json as SJ


@pytest.fixture(scope="module")
def tweets(spark):
    return golden_tweets(spark).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_parse_accepts_nine_and_rejects_two(spark):
    parsed = SJ.parse_status_lines(golden_lines(spark))
    reasons = {r["line_no"]: r["reason"] for r in parsed.collect()}
    assert sum(1 for r in reasons.values() if r is None) == 9
    assert reasons[10] == "malformed"
    assert reasons[11] == "no_user"


def test_ranking_sums_per_tweet_maxima(tweets):
    top = R.top_influencers(tweets, 20)
    assert [(r["rank"], r["screen_name"], r["total_retweets"]) for r in top.collect()] == [
        (1, "ann", 7), (2, "bob", 6), (3, "cat", 1), (4, "eve", 1)]


def test_tie_at_k_goes_to_the_smaller_name(tweets):
    top = R.top_influencers(tweets, 3)
    assert [r["screen_name"] for r in top.collect()] == ["ann", "bob", "cat"]


def test_peak_is_the_single_highest_counter(tweets):
    peak = as_dict(R.peak_retweets_per_user(retweet_observations(tweets)), "screen_name",
                   "peak_retweets")
    assert peak == {"ann": 5, "bob": 6, "cat": 1, "eve": 1}


def test_sql_form_of_the_ranking(tweets):
    rows = R.top_influencers_by_text(tweets, 20).collect()
    got = [(r["retweeted_screen_name"], r["total_retweets"], r["tweet_count"]) for r in rows]
    assert got == [("bob", 6, 1), ("ann", 5, 1), ("eve", 1, 1), ("cat", 0, 1), (None, 0, 1)]


def test_past_month_then_ranking(tweets):
    as_of = datetime(2024, 2, 7, 10, 0, tzinfo=timezone.utc)
    top = R.top_influencers(filter_past_month(tweets, as_of, 1), 20)
    assert [(r["screen_name"], r["total_retweets"]) for r in top.collect()] == [
        ("bob", 6), ("ann", 2), ("cat", 1), ("eve", 1)]


def test_adjacency_lists(tweets):
    adj = {r["src"]: r["dsts"] for r in G.adjacency_lists(G.distinct_edges(retweet_edges(tweets))).collect()}
    assert adj == {"ann": ["bob", "eve"], "bob": ["ann", "bob"], "cat": ["ann", "bob"], "dan": ["cat"]}


def test_induced_subgraph_of_top_three(spark, tweets):
    top = R.top_influencers(tweets, 3).select("screen_name")
    sub = G.induced_subgraph(G.distinct_edges(retweet_edges(tweets)), top, small=True)
    assert sorted(tuple(r) for r in sub.collect()) == [
        ("ann", "bob"), ("bob", "ann"), ("bob", "bob"), ("cat", "ann"), ("cat", "bob")]


@pytest.mark.parametrize("rounds, expected", [
    (1, {"ann": 1.0, "bob": 1.5, "cat": 1.0, "eve": 0.5}),
    (2, {"ann": 1.25, "bob": 1.75, "eve": 0.5}),
    (3, {"ann": 0.875, "bob": 1.5, "eve": 0.625}),
])
def test_undamped_rounds(tweets, rounds, expected):
    scores = as_dict(PR.pagerank_rounds(retweet_edges(tweets), rounds), "screen_name", "score")
    assert scores == pytest.approx(expected)


def test_damped_pagerank_converges(tweets):
    result = PR.pagerank_converged(retweet_edges(tweets))
    scores = as_dict(result.scores, "screen_name", "score")
    assert scores == pytest.approx(
        {"ann": 1.351345, "bob": 1.925666, "cat": 0.551957, "dan": 0.298355, "eve": 0.872676},
        abs=1e-6)
    assert len(result.trace) == 14
    assert sum(scores.values()) == pytest.approx(5.0)
    assert [t[1] < 1e-6 for t in result.trace] == [False] * 13 + [True]


def test_network_of_top_three(tweets):
    top = R.top_influencers(tweets, 3).select("screen_name")
    sub = G.distinct_edges(G.induced_subgraph(retweet_edges(tweets), top, small=True))
    scores = as_dict(PR.pagerank_converged(sub, vertices=top).scores, "screen_name", "score")
    assert scores == pytest.approx({"ann": 1.0, "bob": 1.85, "cat": 0.15}, abs=1e-6)


def test_empty_input_gives_empty_results(spark, tweets):
    empty = tweets.where(F.lit(False))
    assert R.top_influencers(empty, 20).count() == 0
    assert PR.pagerank_converged(retweet_edges(empty)).scores.count() == 0

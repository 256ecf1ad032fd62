"""Score propagation against a direct NumPy computation on graphs built here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ripple.operators import pagerank as PR


def random_edges(seed: int, n: int = 40, m: int = 150):
    rng = random.Random(seed)
    names = [f"u{i:02d}" for i in range(n)]
    # A heavy target, self-loops, repeats and vertices without out-links.
    edges = [(rng.choice(names[: n - 5]), rng.choice(names[:3] * 5 + names)) for _ in range(m)]
    return edges + edges[:10]


def brute_damped(edges, d=0.85, tol=1e-6, max_iter=100):
    names = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    distinct = sorted(set(edges))
    out = np.zeros(n)
    for s, _ in distinct:
        out[idx[s]] += 1
    score = np.ones(n)
    for rnd in range(1, max_iter + 1):
        incoming = np.zeros(n)
        for s, t in distinct:
            incoming[idx[t]] += score[idx[s]] / out[idx[s]]
        dangling = score[out == 0].sum()
        new = (1 - d) + d * (incoming + dangling / n)
        change = np.abs(new - score).mean()
        score = new
        if change < tol:
            return dict(zip(names, score)), rnd
    raise AssertionError("did not converge")


def brute_undamped(edges, rounds):
    distinct = sorted(set(edges))
    out = {}
    for s, _ in distinct:
        out[s] = out.get(s, 0) + 1
    score = {s: 1.0 for s in out}
    for _ in range(rounds):
        new = {}
        for s, t in distinct:
            if s in score:
                new[t] = new.get(t, 0.0) + score[s] / out[s]
        score = new
    return score


@pytest.mark.parametrize("seed", [1, 2])
def test_damped_matches_direct_computation(spark, seed):
    edges = random_edges(seed)
    df = spark.createDataFrame(edges, "src string, dst string")
    result = PR.pagerank_converged(df)
    want, rounds = brute_damped(edges)
    got = {r["screen_name"]: r["score"] for r in result.scores.collect()}
    assert got == pytest.approx(want, abs=1e-9)
    assert len(result.trace) == rounds
    assert result.trace[-1][3] == pytest.approx(len(want))


def test_large_score_table_takes_the_shuffled_path(spark):
    edges = random_edges(3)
    df = spark.createDataFrame(edges, "src string, dst string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {r["screen_name"]: r["score"] for r in PR.pagerank_converged(df).scores.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    want, _ = brute_damped(edges)
    assert got == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("rounds", [1, 3])
def test_undamped_matches_direct_computation(spark, rounds):
    edges = random_edges(4)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["screen_name"]: r["score"] for r in PR.pagerank_rounds(df, rounds).collect()}
    assert got == pytest.approx(brute_undamped(edges, rounds), abs=1e-12)


def test_not_converging_within_the_limit_raises(spark):
    df = spark.createDataFrame(random_edges(5), "src string, dst string")
    with pytest.raises(PR.NotConverged):
        PR.pagerank_converged(df, max_iter=2)


def test_links_of_a_middling_graph_are_dealt_over_several_tasks(spark):
    edges = spark.range(600_000).selectExpr("cast(id % 1000 as string) as src", "cast(id div 1000 as string) as dst")
    links = PR.cached_links(edges)
    assert links.rdd.getNumPartitions() == 3 and links.count() == 600_000
    links.unpersist()

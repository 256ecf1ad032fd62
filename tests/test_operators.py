"""Building blocks on small frames built here, including a very hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from ripple.operators.common import global_row_number, group_row_number
from ripple.operators.graph import graph_summary, mutual_pairs


def test_group_numbering_splits_a_hot_group(spark):
    # One made-up key holds most rows; the others are small.
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 7}", i) for i in range(200)] + [(None, 5)]
    df = spark.createDataFrame(rows, "key string, v long").repartition(6)
    numbered = group_row_number(df, ["key"], [F.col("v").desc()])
    got = {}
    for r in numbered.collect():
        got.setdefault(r["key"], []).append((r["position"], r["v"]))
    for key, pairs in got.items():
        pairs.sort()
        assert [p for p, _ in pairs] == list(range(1, len(pairs) + 1))
        values = [v for _, v in pairs]
        assert values == sorted(values, reverse=True)
    assert len(got["hot"]) == 3000


def test_global_numbering(spark):
    df = spark.createDataFrame([(i, str(i % 13)) for i in range(500)], "v long, s string")
    got = [(r["rank"], r["v"]) for r in global_row_number(df, [F.col("v").desc()]).collect()]
    assert sorted(got) == [(i + 1, 499 - i) for i in range(500)]


def test_mutual_pairs_ignore_self_links(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("a", "a"), ("b", "c"), ("c", "d"), ("d", "c"), ("d", "c")],
        "src string, dst string")
    assert sorted(tuple(r) for r in mutual_pairs(edges).collect()) == [("a", "b"), ("c", "d")]


def test_summary_of_an_empty_graph(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    row = graph_summary(empty).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0)

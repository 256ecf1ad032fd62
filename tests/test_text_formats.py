"""Parsers and writers of the saved text formats, on lines built here.

The names and numbers are made up for the tests; each line exercises one rule.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ripple import schemas
from ripple.sources import textformats as TF
from ripple.sources.writers import scored_adjacency_line


def lines(spark, values, prefix="partials/a/part-0"):
    rows = [(prefix if isinstance(v, str) else v[0], i + 1, v if isinstance(v, str) else v[1])
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.LINE)


RANKING_LINES = [
    "ann\t7",              # ok
    "  bob 12x",           # bad number
    "cat",                 # one token
    "",                    # blank
    "   \t ",              # blank
    "dan\t-3\textra",      # ok, negative, extra token ignored
    "eve\t99999999999",    # ok, above 2^31
    "fay\t1.5",            # bad number
    "gus\t9223372036854775808",  # does not fit 64 bits
    "Ann 1",               # ok, case kept
    "hal +4",              # ok, explicit sign
]


def test_read_rankings_and_rejects_partition_the_lines(spark):
    df = lines(spark, RANKING_LINES)
    ok = {r["line_no"]: (r["screen_name"], r["total_retweets"]) for r in TF.read_rankings(df).collect()}
    assert ok == {1: ("ann", 7), 6: ("dan", -3), 7: ("eve", 99999999999), 10: ("Ann", 1), 11: ("hal", 4)}
    bad = {r["line_no"]: r["reason"] for r in TF.ranking_rejects(df).collect()}
    assert bad == {2: "number", 3: "fields", 4: "blank", 5: "blank", 8: "number", 9: "number"}
    assert len(ok) + len(bad) == len(RANKING_LINES)


def test_read_names_takes_first_token_case_kept(spark):
    df = lines(spark, ["ann", "  bob\t7", "ANN note", "", "bob"], prefix="watch/a.txt")
    assert sorted(r["screen_name"] for r in TF.read_names(df).collect()) == ["ANN", "ann", "bob"]


SCORED = [
    ("scored/p0", "ann:1.0\t,bob,eve"),
    ("scored/p0", "bob:abc\t,ann"),
    ("scored/p0", "lone"),
    ("scored/p0", "cat:0.5\t,"),
    ("scored/p0", "dan:1.5:2\t,x,x"),
    ("scored/p0", "eve:1\t,a\tb"),
    ("scored/p0", "fay\t,a"),
    ("scored/p0", "   "),
    ("graph/p0", "ann\t,bob"),
    ("graph/p0", "bob"),
    ("graph/p0", "cat\t,a\t,b"),
    ("graph/p0", " \t,a"),
]


def test_scored_adjacency_parse(spark):
    df = lines(spark, SCORED)
    got = {r["line_no"]: (r["src"], r["score"], r["dsts"]) for r in TF.read_scored_adjacency(df).collect()}
    assert got == {1: ("ann", 1.0, ["bob", "eve"]), 4: ("cat", 0.5, []), 5: ("dan", 1.5, ["x", "x"])}
    linked = {r["line_no"] for r in TF.filter_linked(TF.read_scored_adjacency(df)).collect()}
    assert linked == {1, 5}


def test_adjacency_rejects_reasons(spark):
    df = lines(spark, SCORED)
    got = {r["line_no"]: r["reason"] for r in TF.adjacency_rejects(df).collect()}
    assert got == {2: "score", 3: "fields", 6: "fields", 7: "score", 8: "blank", 10: "fields",
                   11: "fields", 12: "fields"}


def test_scored_line_round_trip(spark):
    rows = [("ann", 0.1 + 0.2, ["bob", "eve"]), ("bob", 1e-7, []), ("cat", 12345.678901234, ["a"])]
    df = spark.createDataFrame(rows, "src string, score double, dsts array<string>")
    written = df.select(scored_adjacency_line(F.col("src"), F.col("score"), F.col("dsts")).alias("value"))
    back = TF.read_scored_adjacency(
        written.select(F.lit("scored/x").alias("file_name"), F.lit(1).cast("bigint").alias("line_no"), "value"))
    assert sorted((r["src"], r["score"], r["dsts"]) for r in back.collect()) == sorted(rows)


def test_weights_keep_valid_finite_non_negative_scores(spark):
    df = lines(spark, [
        ("weight/p0", "ann\t1"),
        ("weight/p0", "ann 3"),
        ("iteration_2/weight/p0", "bob\t0.5"),
        ("iteration_2/weight/p0", "cat\tNaN"),
        ("iteration_2/weight/p0", "dan\t-0.5"),
        ("iteration_2/weight/p0", "eve\t1e400"),
        ("iteration_2/weight/p0", "fay\tx1"),
        ("iteration_2/weight/p0", "gus"),
        ("other/p0", "hal\t1"),
    ])
    got = {(r["snapshot"], r["screen_name"]): r["score"] for r in TF.read_weights(df).collect()}
    assert got == {(0, "ann"): 3.0, (2, "bob"): 0.5}
    assert sorted(r["snapshot"] for r in TF.snapshots_present(df).collect()) == [0, 2]


@pytest.mark.parametrize("text, ok", [("1", True), ("-2.5", True), (".5", True), ("1e3", True),
                                      ("NaN", False), ("abc", False), ("", False), ("1.5:2", False)])
def test_decimal_rule(spark, text, ok):
    from ripple.functions.text import decimal_or_null

    value = spark.range(1).select(decimal_or_null(F.lit(text)).alias("v")).first()["v"]
    assert (value is not None) == ok


def test_read_text_lines_numbers_lines_per_file(spark, scratch):
    import os

    from ripple.sources.tables import read_text_lines

    # Made-up ranking files in nested folders, as earlier runs leave them.
    files = {"partials/a/part-0": ["ann\t7", "", "bob\t3"], "partials/b/part-1": ["cat\t1"]}
    for name, content in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("\n".join(content) + "\n")
    got = sorted(tuple(r) for r in read_text_lines(spark, scratch).collect())
    want = sorted((name, i + 1, v) for name, content in files.items() for i, v in enumerate(content))
    assert got == want
    parsed = TF.read_rankings(read_text_lines(spark, scratch))
    assert sorted((r["file_name"], r["line_no"]) for r in parsed.collect()) == [
        ("partials/a/part-0", 1), ("partials/a/part-0", 3), ("partials/b/part-1", 1)]

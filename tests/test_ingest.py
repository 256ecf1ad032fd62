"""Raw collector lines: acceptance rules, quoted counters, quarantine, idempotent reruns.

Every status below is made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, tables_dir
from fixture import dumps
from ripple import schemas
from ripple.plans import ingest_jobs as IJ
from ripple.sources import status_json as SJ

RT = {"id": 5, "text": "héllo  wörld 🚀", "retweet_count": "27", "user": {"screen_name": "Ann"}}
LINES = [
    dumps({"id": 1, "created_at": "Fri Mar 01 10:00:00 +0000 2024", "user": {"screen_name": "bob"},
           "retweet_count": "3", "retweeted_status": RT, "extra": [1, 2]}),
    dumps({"id": 2, "created_at": "2024-03-01T10:00:00Z", "user": {"screen_name": "cat"},
           "retweet_count": None}),
    dumps({"id": 3, "user": {"name": "no screen name"}}),
    dumps({"id": 4, "user": {"screen_name": "dan"}, "retweeted_status": {"id": 9, "user": {}}}),
    dumps({"id": 5, "user": {"screen_name": "eve"}, "retweeted_status": None}),
    '{"limit":{"track":7}}',
    '{"id": 6, "user": {"screen_name": "fay"',
    "",
    "   ",
    dumps({"id": 1, "created_at": "Fri Mar 01 10:00:00 +0000 2024", "user": {"screen_name": "bob"},
           "retweet_count": "3", "retweeted_status": RT, "extra": [1, 2]}),
]


def frame(spark):
    return spark.createDataFrame([("inbox/x", i + 1, v) for i, v in enumerate(LINES)], schemas.LINE)


def test_acceptance_rules_and_reasons(spark):
    parsed = SJ.parse_status_lines(frame(spark))
    reasons = {r["line_no"]: r["reason"] for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "no_user", 4: "incomplete_retweet", 5: None,
                       6: "no_user", 7: "malformed", 8: "blank", 9: "blank", 10: None}


def test_text_after_the_object_is_rejected(spark):
    # Made-up lines: valid statuses followed by extra text, and one whose strings hold brackets.
    values = ['{"id": 1, "user": {"screen_name": "a"}} trailing',
              '{"id": 1, "user": {"screen_name": "a"}}{"id": 2}',
              '{"id": 1, "user": {"screen_name": "a"}}}',
              '{"id": 1, "user": {"screen_name": "a \\" } x {"}, "t": ["}", "]", [1]]}',
              '  {"id": 1, "user": {"screen_name": "b"}, "e": {}}  ']
    df = spark.createDataFrame([("x", i + 1, v) for i, v in enumerate(values)], schemas.LINE)
    reasons = [r["reason"] for r in SJ.parse_status_lines(df).orderBy("line_no").collect()]
    assert reasons == ["malformed", "malformed", "malformed", None, None]
    assert [strict_accept(v) for v in values] == [False, False, False, True, True]


def test_flat_values(spark):
    flat = {r["line_no"]: r for r in SJ.flat_statuses(
        SJ.accepted_statuses(SJ.parse_status_lines(frame(spark)))).collect()}
    first = flat[1]
    assert (first["id"], first["screen_name"], first["retweet_count"]) == (1, "bob", 3)
    assert (first["rt_id"], first["rt_screen_name"], first["rt_retweet_count"]) == (5, "Ann", 27)
    assert first["rt_text"] == "héllo  wörld 🚀"
    assert first["created_at"] is not None
    assert flat[2]["created_at"] is None and flat[2]["retweet_count"] is None
    assert flat[5]["rt_id"] is None
    assert sorted(flat) == [1, 2, 5, 10]


def test_rerun_of_a_batch_adds_nothing_twice(spark, scratch):
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    first = IJ.ingest_lines(frame(spark), table, quarantine, "b1")
    again = IJ.ingest_lines(frame(spark), table, quarantine, "b1")
    assert first == again == {"accepted": 4, "rejected": 6}
    assert spark.read.parquet(table).count() == 4
    assert spark.read.parquet(quarantine).count() == 6


def test_ingest_job_on_landed_lines_matches_counts(spark, scratch):
    where = tables_dir("odd")
    out = IJ.tweet_ingest_job(spark, where, table=scratch + "/t", quarantine=scratch + "/q")
    lines = spark.read.parquet(os.path.join(where, "tweet_lines.parquet"))
    rejected = spark.read.parquet(scratch + "/q").count()
    assert out.count() + rejected == lines.count()
    assert out.select("file_name", "line_no").distinct().count() == out.count()


def test_dedupe_keeps_latest_version(spark, scratch):
    where = tables_dir("odd")
    got = IJ.tweet_dedupe(spark, where, output=scratch + "/d")
    assert_same(got.select("id", "collected_at", "versions"), duck(where), IJ.TWEET_DEDUPE_SQL)
    tweets = spark.read.parquet(os.path.join(where, "tweets.parquet"))
    latest = tweets.groupBy("id").agg(F.max("collected_at").alias("collected_at"))
    best = tweets.join(latest, ["id", "collected_at"]).groupBy("id").agg(
        F.max("retweet_count").alias("best"))
    joined = got.join(best, "id")
    assert joined.where(~F.col("retweet_count").eqNullSafe(F.col("best"))).count() == 0


def strict_accept(value: str) -> bool:
    """The acceptance rule written directly with Python's strict JSON reader."""
    import json

    try:
        status = json.loads(value)
    except ValueError:
        return False
    if not isinstance(status, dict):
        return False
    user = status.get("user")
    if not isinstance(user, dict) or not isinstance(user.get("screen_name"), str):
        return False
    original = status.get("retweeted_status")
    if original is None:
        return True
    if not isinstance(original, dict) or original.get("id") is None:
        return False
    author = original.get("user")
    return isinstance(author, dict) and author.get("screen_name") is not None


def test_acceptance_matches_a_strict_reader_on_landed_lines(spark):
    for folder in ("odd", "sf0.01"):
        lines = spark.read.parquet(os.path.join(tables_dir(folder), "tweet_lines.parquet"))
        rows = SJ.parse_status_lines(lines).select("value", "reason").collect()
        assert rows
        for r in rows:
            assert strict_accept(r["value"]) == (r["reason"] is None), r["value"][:200]


def test_very_long_lines_parse(spark):
    # Made-up status whose text is long and full of escapes and quotes.
    text = ('word \\"quoted\\" \\u00fc \\\\ ' * 12000)
    line = '{"id": 1, "user": {"screen_name": "a"}, "text": "' + text + '"}'
    df = spark.createDataFrame([("x", 1, line), ("x", 2, line + " extra")], schemas.LINE)
    reasons = [r["reason"] for r in SJ.parse_status_lines(df).orderBy("line_no").collect()]
    assert reasons == [None, "malformed"]


@pytest.mark.parametrize("line, reason", [
    ('{"user": {"screen_name": "a"}}, {"user": {"screen_name": "b"}}', "malformed"),
    ('{"user": {"screen_name": "a"}}}', "malformed"),
    ('{"user": {"screen_name": "a"}, "end": 1} x', "malformed"),
    ('[{"user": {"screen_name": "a"}}]', "malformed"),
    ('{"user": {"screen_name": 7}}', "no_user"),
    ('{"user": {"screen_name": true}}', "no_user"),
    ('{"user": {"screen_name": {"x": 1}}}', "no_user"),
    (' {"user": {"screen_name": "7"}} ', None),
])
def test_only_one_object_with_a_text_as_name_is_accepted(spark, line, reason):
    # Made-up lines.
    parsed = SJ.parse_status_lines(spark.createDataFrame([("x", 1, line)], schemas.LINE)).first()
    assert parsed["reason"] == reason

"""Parsing raw collector JSON lines into statuses, with a quarantine.

A line is accepted when it is one complete JSON object whose
``user.screen_name`` is a string and, if it embeds a non-null
``retweeted_status``, that original has an id and an author name.  Everything
else (blank lines, truncated JSON, deletion and rate-limit notices, statuses
without the fields a ranking needs) is rejected with a reason.

Parsing uses ``from_json`` with a fixed schema in permissive mode, so it runs
inside the scan's stage with no Python; counters that collectors quote as
strings are read as text and converted strictly, so one written as ``3.0`` is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple import schemas
from ripple.functions.text import is_blank, long_or_null
from ripple.functions.timeparse import status_time

# Reasons a collector line is quarantined, in the order they are checked.
REJECT_REASONS = ("blank", "malformed", "no_user", "incomplete_retweet")

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Strict JSON: neither 'single quotes' nor NaN.
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Accepted statuses as they are landed.
LANDED_SCHEMA = (
    "file_name string, line_no bigint, id bigint, created_at string, user struct<id: bigint, "
    "screen_name: string, name: string, followers_count: bigint>, text string, lang string, "
    "retweet_count bigint, retweeted_status struct<id: bigint, created_at: string, text: string, "
    "retweet_count: bigint, user: struct<id: bigint, screen_name: string, "
    "followers_count: bigint>>"
)


def whole_object(value: F.Column, schema: str) -> F.Column:
    """``value`` parsed as one complete JSON object of ``schema``, or null.

    Spark's JSON reader stops after the first value, so text behind an object would go
    unnoticed.  The value is therefore put into an object of its own, followed by the
    value's digest: only if nothing but one value stands before it, the digest is found.
    """
    digest = F.sha2(value, 256)
    enclosed = F.concat(F.lit('{"line":'), value, F.lit(',"end":"'), digest, F.lit('"}'))
    parsed = F.from_json(enclosed, f"line {schema}, end string, _corrupt_record string", _PARSE_OPTIONS)
    return F.when(parsed["_corrupt_record"].isNull() & (parsed["end"] == digest), parsed["line"])


def is_json(value: F.Column, kind: str) -> F.Column:
    """True where a variant holds a JSON value of a type, such as ``STRING`` or ``BIGINT``."""
    return F.coalesce(F.schema_of_variant(value) == kind, F.lit(False))


def _number(c: F.Column) -> F.Column:
    """A JSON number or quoted decimal string as bigint; other text gives null."""
    return long_or_null(F.trim(c))


def parse_status_lines(lines: DataFrame) -> DataFrame:
    """Parse a line table into one row per line with a ``reason`` (null = accepted).

    Returns ``file_name, line_no, value, status, reason`` where ``status`` is
    the nested status in the shape of the tweets table.
    """
    js = whole_object(F.col("value"), schemas.RAW_STATUS_JSON.simpleString())
    parsed = lines.select("file_name", "line_no", "value", js.alias("j"))
    j = F.col("j")
    rt = j["retweeted_status"]
    reason = (
        F.when(is_blank(F.col("value")), F.lit("blank"))
        .when(j.isNull(), F.lit("malformed"))
        .when(~is_json(j["user"]["screen_name"], "STRING"), F.lit("no_user"))
        .when(
            rt.isNotNull() & (rt["id"].isNull() | rt["user"]["screen_name"].isNull()),
            F.lit("incomplete_retweet"),
        )
    )
    original = F.when(
        rt.isNotNull(),
        F.struct(
            _number(rt["id"]).alias("id"),
            rt["created_at"].alias("created_at"),
            rt["text"].alias("text"),
            _number(rt["retweet_count"]).alias("retweet_count"),
            F.struct(
                _number(rt["user"]["id"]).alias("id"),
                rt["user"]["screen_name"].alias("screen_name"),
                _number(rt["user"]["followers_count"]).alias("followers_count"),
            ).alias("user"),
        ),
    )
    status = F.struct(
        _number(j["id"]).alias("id"),
        j["created_at"].alias("created_at"),
        F.struct(
            _number(j["user"]["id"]).alias("id"),
            j["user"]["screen_name"].cast("string").alias("screen_name"),
            j["user"]["name"].alias("name"),
            _number(j["user"]["followers_count"]).alias("followers_count"),
        ).alias("user"),
        j["text"].alias("text"),
        j["lang"].alias("lang"),
        _number(j["retweet_count"]).alias("retweet_count"),
        original.alias("retweeted_status"),
    )
    return parsed.select("file_name", "line_no", "value", status.alias("status"), reason.alias("reason"))


def accepted_statuses(parsed: DataFrame) -> DataFrame:
    """Accepted lines as nested statuses keyed by ``file_name, line_no``."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "status.*")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their raw value and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def flat_statuses(statuses: DataFrame) -> DataFrame:
    """The flat view of accepted statuses used by ingest reports."""
    rt = F.col("retweeted_status")
    return statuses.select(
        "file_name",
        "line_no",
        F.col("id"),
        status_time("created_at").alias("created_at"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("retweet_count"),
        rt["id"].alias("rt_id"),
        rt["user"]["screen_name"].alias("rt_screen_name"),
        rt["text"].alias("rt_text"),
        rt["retweet_count"].alias("rt_retweet_count"),
    )

"""Explicit schemas for every dataset the library reads or writes.

Nothing is inferred: statuses, landed text lines and the typed outputs all use
the schemas below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The author of a status or of an embedded original.
USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ]
)

ORIGINAL_USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ]
)

# The original status embedded in a retweet.
RETWEETED_STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("user", ORIGINAL_USER),
    ]
)

# One collected status, nested as it lands in the tweets table.
TWEET = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("user", USER),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("retweeted_status", RETWEETED_STATUS),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# A landed text line: which file, which 1-based line, and the raw text.
LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# The JSON shape of a raw collector line.  Numbers that collectors sometimes
# quote (counters, ids) are read as text and converted strictly afterwards,
# so a quoted counter does not turn a whole status into a parse failure.
_RAW_USER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("followers_count", T.StringType()),
    ]
)
# The posting user's name must be a JSON string, so its JSON type is kept.
_RAW_POSTER = T.StructType(
    [T.StructField(f.name, T.VariantType() if f.name == "screen_name" else f.dataType) for f in _RAW_USER]
)
_RAW_ORIGINAL = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweet_count", T.StringType()),
        T.StructField("user", _RAW_USER),
    ]
)
RAW_STATUS_JSON = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("user", _RAW_POSTER),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_count", T.StringType()),
        T.StructField("retweeted_status", _RAW_ORIGINAL),
    ]
)

# Flat per-sighting observation table landed for later rankings.
OBSERVATION = T.StructType(
    [
        T.StructField("collected_day", T.DateType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("retweeter", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)

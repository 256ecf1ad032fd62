"""Token and number expressions for the line-oriented text formats.

White space means the characters matched by ``\\s`` (space, tab, line breaks,
vertical tab, form feed).  Numbers are read strictly: an integer is an
optionally signed run of decimal digits that fits 64 bits, a decimal number is
an optionally signed decimal with an optional exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_REGEX = r"^[+-]?[0-9]+$"
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True for an empty or white-space-only string."""
    return strip_ws(c) == F.lit("")


def tokens(c: Column | str) -> Column:
    """Split the stripped text on runs of white space; a blank line gives []."""
    stripped = strip_ws(c)
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\s+")
    )


def first_token(c: Column | str) -> Column:
    """The stripped text up to its first white-space character; null if blank."""
    stripped = strip_ws(c)
    return F.when(stripped != F.lit(""), F.regexp_extract(stripped, r"^(\S+)", 1))


def long_or_null(c: Column | str) -> Column:
    """A signed base-10 integer that fits 64 bits, else null."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_REGEX), text.try_cast("bigint"))


def decimal_or_null(c: Column | str) -> Column:
    """A decimal number (optionally with exponent) as a double, else null."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_REGEX), text.try_cast("double"))

"""Time expressions that do not depend on the session time zone.

Statuses carry their posting time as text in the collector's form
``Fri Mar 01 10:00:00 +0000 2024``.  Only that exact form is accepted; ISO
text, other offsets and garbage give null.  Day, hour and week boundaries are
computed from epoch seconds, so they are UTC whatever the session zone is.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The collector's time form: weekday, month, day, time, the UTC offset +0000, year.
STATUS_TIME_REGEX = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"
)
# Spark rejects the weekday field when parsing, so the weekday is checked by the
# regex above and the remaining text is parsed with this pattern.
_AFTER_WEEKDAY = "MMM dd HH:mm:ss Z yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_time(c: Column | str) -> Column:
    """Parse a collector time string to a timestamp, null if not in that form."""
    text = _col(c)
    parsed = F.try_to_timestamp(F.substring(text, 5, 64), F.lit(_AFTER_WEEKDAY))
    return F.when(text.rlike(STATUS_TIME_REGEX), parsed)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))


def months_before(as_of: datetime, months: int) -> datetime:
    """``as_of`` moved back by whole calendar months, clamping the day of month.

    Computed once on the driver for a query parameter, in UTC.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    as_of = as_of.astimezone(timezone.utc)
    month_index = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(month_index, 12)
    month += 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return as_of.replace(year=year, month=month, day=day)

"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from ripple.functions.text import (
    decimal_or_null,
    first_token,
    is_blank,
    long_or_null,
    strip_ws,
    tokens,
)
from ripple.functions.timeparse import (
    months_before,
    status_time,
    utc_date,
    utc_hour,
    week_start,
)

__all__ = [
    "decimal_or_null",
    "first_token",
    "is_blank",
    "long_or_null",
    "months_before",
    "status_time",
    "strip_ws",
    "tokens",
    "utc_date",
    "utc_hour",
    "week_start",
]

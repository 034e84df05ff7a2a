"""Null-safe scalar expressions used throughout the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and behaves the same under ANSI mode and any session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Candle times below this are in seconds rather than milliseconds (before 2001-09-09 in ms).
MIN_MS_TIMESTAMP = 10**12


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL; Spark otherwise orders NaN above every number."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL for a zero or NULL denominator instead of raising."""
    return F.try_divide(col(num), col(den))


def positive_log_ratio(num: str | Column, den: str | Column) -> Column:
    """ln(num / den), NULL unless both are above 0."""
    n, d = col(num), col(den)
    return F.when((n > 0) & (d > 0), F.ln(n / d))


def ms_to_date(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def ms_to_timestamp(ms: str | Column) -> Column:
    return F.timestamp_millis(col(ms))


def timestamp_to_ms(ts: str | Column) -> Column:
    return F.unix_millis(col(ts))


def parkinson_factor(periods: float = 365.0) -> float:
    """Annualization factor sqrt(periods / (4 ln 2)) of the Parkinson estimator."""
    return math.sqrt(periods / (4.0 * math.log(2.0)))


def is_finite(c: str | Column) -> Column:
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: str | Column) -> Column:
    """Trim ASCII spaces only; tabs and non-breaking spaces are kept."""
    return F.trim(col(c))


def clean_lower(c: str | Column) -> Column:
    """lower(trim(c)) with the space-only trim."""
    return F.lower(space_trim(c))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * n / d rounded half up to two decimals, NULL when d is 0 or NULL.

    Computed exactly in integer basis points, floor((20000 n + d) / 2d), so
    ties never depend on floating point. Valid for n >= 0, d > 0.
    """
    n = col(numerator).cast(T.DecimalType(38, 0))
    d = col(denominator).cast(T.DecimalType(38, 0))
    basis_points = F.call_function("div", n * F.lit(20000) + d, d * F.lit(2))
    return F.when(d != 0, basis_points / F.lit(100.0))


def basis_points(numerator: str | Column, denominator: str | Column) -> Column:
    """The rounded percentage in integer hundredths, NULL when d is 0."""
    n = col(numerator).cast(T.DecimalType(38, 0))
    d = col(denominator).cast(T.DecimalType(38, 0))
    return F.when(d != 0, F.call_function("div", n * F.lit(20000) + d, d * F.lit(2)))


def ratio_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded 100 * n / d as a double, NULL when d is 0."""
    d = col(denominator).cast(T.DoubleType())
    return F.when(d != 0, F.lit(100.0) * col(numerator).cast(T.DoubleType()) / d)


def month_start(ts: str | Column) -> Column:
    """First instant of the timestamp's month, staying zone-less."""
    return F.trunc(col(ts).cast(T.DateType()), "month").cast(T.TimestampNTZType())


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 of the ISO week holding the timestamp."""
    day = col(ts).cast(T.DateType())
    days_since_monday = (F.dayofweek(day) + F.lit(5)) % F.lit(7)
    return F.date_sub(day, days_since_monday).cast(T.TimestampNTZType())


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from start to end for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in hours as a double."""
    return micros_between(start, end).cast(T.DoubleType()) / F.lit(3_600_000_000.0)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """floor((end - start) in days), negative when end is earlier."""
    micros = micros_between(start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast(T.LongType())


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 for a zone-less timestamp."""
    return micros_between(F.lit(_EPOCH).cast(T.TimestampNTZType()), ts)


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-'.

    One part gives the MD5 of its decimal text, e.g. md5('123'), and NULL for
    a NULL key. With several parts a NULL part is replaced by a fixed
    sentinel, since ``concat_ws`` would otherwise skip it silently.
    """
    if len(parts) == 1:
        return F.md5(col(parts[0]).cast(T.StringType()))
    texts = [F.coalesce(col(p).cast(T.StringType()), F.lit("_null_")) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def null_safe_flag(c: Column) -> Column:
    """A boolean that is false where the expression is NULL."""
    return F.coalesce(c, F.lit(False))


def count_where(condition: Column) -> Column:
    """Rows where the condition is true, as BIGINT (0 on no rows)."""
    return F.count_if(null_safe_flag(condition)).cast(T.LongType())

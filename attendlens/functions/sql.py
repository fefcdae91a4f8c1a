"""Spark SQL expression text for the hot projections.

A projection written as ``selectExpr`` strings is parsed by Spark in one
call, where the same projection built from ``Column`` objects costs one
JVM round trip per column, function and literal. Plans are identical either
way; only the driver-side cost of building them differs.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def flag(condition: str) -> str:
    """A boolean that is false where the condition is NULL."""
    return f"coalesce({condition}, false)"


def count_where(condition: str, alias: str) -> str:
    return f"count_if(coalesce({condition}, false)) AS {alias}"


def pct(numerator: str, denominator: str) -> str:
    """100 * n / d rounded half up to two decimals in exact integer basis points; NULL when d is 0."""
    n = f"CAST(({numerator}) AS DECIMAL(38,0))"
    d = f"CAST(({denominator}) AS DECIMAL(38,0))"
    return f"CASE WHEN {d} <> 0 THEN CAST(({n} * 20000 + {d}) div ({d} * 2) AS DOUBLE) / 100 END"


def basis_points(numerator: str, denominator: str) -> str:
    n = f"CAST(({numerator}) AS DECIMAL(38,0))"
    d = f"CAST(({denominator}) AS DECIMAL(38,0))"
    return f"CASE WHEN {d} <> 0 THEN ({n} * 20000 + {d}) div ({d} * 2) END"


def month_start(column: str) -> str:
    """First instant of the month, zone-less."""
    return f"CAST(trunc(CAST({column} AS DATE), 'MM') AS TIMESTAMP_NTZ)"


def clean_lower(column: str) -> str:
    """lower(trim(c)); trim removes ASCII spaces only."""
    return f"lower(trim({column}))"

"""Helpers comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEEDS = ("patients", "doctors", "appointments", "billing_lines", "review_decisions", "confirmed_ledger", "provider_slots")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return value


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def assert_same_rows(spark_df, root: str, sql: str, ordered_columns: bool = True) -> None:
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalised(got), normalised(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if g != e:
        diffs = [(a, b) for a, b in zip(g, e) if a != b][:5]
        raise AssertionError(f"{len([1 for a, b in zip(g, e) if a != b])} rows differ, e.g. {diffs}")

"""Jobs built from feeds cut at a load time, checked by brute force, and the publish guard.

The brute-force side runs the expected-result statements in DuckDB over views
of the feeds filtered to the same load cut-off.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from attendlens.operators import checks
from attendlens.plans import expected_sql, jobs
from attendlens.plans.publish import MART_NAMES, publish_checked_tables, publish_if_checks_pass, run_checks_publish_guard
from attendlens.sources import sinks
from tests.compare import FEEDS

CUT = dt.datetime(2024, 9, 1, 5, 0)


def _duck(root: str, loaded_before: dt.datetime | None):
    con = duckdb.connect()
    for name in FEEDS:
        where = ""
        if loaded_before is not None and name in ("appointments", "billing_lines"):
            where = f" WHERE loaded_at <= TIMESTAMP '{loaded_before:%Y-%m-%d %H:%M:%S}'"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet'){where}")
    return con


def _monthly(root, loaded_before):
    rows = _duck(root, loaded_before).execute(expected_sql.statement("no_show_by_month")).fetchall()
    return {tuple(r[:4]): r for r in rows}


def _same(a, b) -> bool:
    return all(
        (x is None and y is None) or (x is not None and y is not None and (x == y or (
            isinstance(x, float) and math.isclose(x, y, abs_tol=1e-9))))
        for x, y in zip(a, b)
    )


def test_restatement_after_the_last_load_is_empty(spark, sf001):
    assert jobs.late_arrival_restatement(spark, sf001, dt.datetime(2030, 1, 1)).count() == 0


def test_queue_growth_matches_brute_force(spark, sf001):
    as_of = dt.datetime(2024, 9, 10, 6, 0)
    sql = f"SELECT count(*) FROM ({expected_sql.statement('review_queue')}) q"
    current = _duck(sf001, as_of).execute(sql).fetchone()[0]
    previous = _duck(sf001, as_of - dt.timedelta(hours=24)).execute(sql).fetchone()[0]
    r = jobs.check_queue_growth(spark, sf001, as_of).first()
    assert (r.previous_rows, r.current_rows, r.growth, r.tripped) == (
        previous, current, current - previous, current - previous > 50)


def test_guard_keeps_previous_marts_when_an_assertion_fails(spark, sf001, scratch_dir):
    rows = {r.mart: r for r in run_checks_publish_guard(spark, sf001).collect()}
    assert set(rows) == set(MART_NAMES)
    assert all(r.readers_consistent for r in rows.values())
    # The feed repeats slot ids, so an assertion always fails on it.
    assert all(r.failed_error_checks > 0 and not r.published for r in rows.values())
    assert all(r.rows_before == r.rows_after for r in rows.values())


def test_guard_publishes_when_nothing_fails_at_error_level(spark, sf0001, scratch_dir):
    failing = {r.test_name for r in jobs.data_tests(spark, sf0001).collect() if r.failing_rows > 0}
    published, report = publish_if_checks_pass(spark, sf0001, scratch_dir, warn_only=failing)
    assert published
    assert sinks.read_mart(spark, scratch_dir, "reconciliation_bridge").count() == 1
    assert {r.severity for r in report.collect() if r.test_name in failing} <= {"warn"}


@pytest.mark.parametrize("severity", ["error", "warn"])
def test_own_checks_block_publishing_at_error_level_only(spark, sf0001, scratch_dir, severity):
    own = [
        checks.TableCheck("no_marts_row", lambda tables: tables["reconciliation_bridge"], severity),
        checks.TableCheck("nothing_wrong", lambda tables: tables["doctors"].limit(0)),
    ]
    published, report = publish_if_checks_pass(
        spark, sf0001, scratch_dir, warn_only=set(checks.ASSERTIONS), own_checks=own
    )
    assert published == (severity == "warn")
    found = {r.test_name: (r.failing_rows, r.severity) for r in report.collect()}
    assert found["no_marts_row"] == (1, severity) and found["nothing_wrong"] == (0, "error")
    assert len(found) == len(checks.ASSERTIONS) + 2
    assert (sinks.current_run(spark, scratch_dir) is not None) == published


def test_tables_are_published_one_by_one(spark, scratch_dir):
    def publish(*ledger_ids):
        tables = {
            "ledger": spark.createDataFrame([(i,) for i in ledger_ids], "slot long"),
            "lines": spark.createDataFrame([(1, None), (2, 5), (2, 5)], "slot long, amount long"),
        }
        known = {"slots": spark.createDataFrame([(1,), (None,)], "slot long")}
        own = [
            checks.TableCheck("unique", lambda t: checks.check_unique(t["ledger"], "slot"), "error", "ledger"),
            checks.TableCheck("known", lambda t: checks.check_relationship(t["lines"], "slot", t["slots"], "slot"), "warn", "lines"),
            checks.TableCheck("set", lambda t: checks.check_not_null(t["ledger"], "slot"), "warn", "ledger"),
        ]
        rows = publish_checked_tables(tables, own, known, scratch_dir).collect()
        kept = [r.slot for r in sinks.read_mart(spark, f"{scratch_dir}/ledger", "ledger").collect()]
        return {tuple(r) for r in rows}, sorted(kept, key=str)

    lines = ("known", "lines", "warn", 2, "warn", True)
    assert publish(1, 2, None) == (
        {("unique", "ledger", "error", 0, "pass", True), ("set", "ledger", "warn", 1, "warn", True), lines}, [1, 2, None]
    )
    assert publish(3, 3, 3, 4, None, None) == (
        {("unique", "ledger", "error", 1, "error", False), ("set", "ledger", "warn", 2, "warn", False), lines}, [1, 2, None]
    )
    assert publish(9)[1] == [9]

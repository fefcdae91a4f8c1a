"""The daily run: freshness gate, quarantine, ledger append, guarded publish, queue growth."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from attendlens.operators.checks import TableCheck
from attendlens.operators.quarantine import latest_slots
from attendlens.operators.review import CONFIRMATION_COLUMNS, corrected_fact, corrected_stored_fact
from attendlens.plans import daily
from attendlens.plans.expected_sql import statement
from attendlens.plans.feeds import StagedFeeds
from attendlens.plans.ledger import read_ledger, seed_ledger
from attendlens.sources import sinks
from attendlens.sources.feeds import read_feed
from tests.compare import FEEDS, normalised
from tests.test_plans import plan_text

#: The slots that are left, one row each: later steps are then stated by the same SQL as their own jobs.
TRUSTED_SLOTS = """
    WITH latest AS (
        SELECT DISTINCT a.* FROM given.appointments a
        JOIN (SELECT appointment_id, max(loaded_at) AS loaded_at FROM given.appointments GROUP BY 1) USING (appointment_id, loaded_at)
    )
    SELECT * FROM latest
    WHERE patient_id IN (SELECT patient_id FROM given.patients)
        AND appointment_id IN (SELECT appointment_id FROM latest GROUP BY 1 HAVING count(*) = 1)
"""


def expected_fact(root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("CREATE SCHEMA given")
    for name in FEEDS:
        con.execute(f"CREATE VIEW given.{name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
        one = f"SELECT * FROM given.{name}"
        if name in ("patients", "doctors"):  # no attribute of theirs reaches the compared columns
            one += f" QUALIFY row_number() OVER (PARTITION BY {name[:-1]}_id) = 1"
        con.execute(f"CREATE TABLE {name} AS {TRUSTED_SLOTS if name == 'appointments' else one}")
    con.execute(f"CREATE TABLE additions AS {statement('ledger_append')}")
    con.execute("INSERT INTO confirmed_ledger SELECT * FROM additions")
    return con.execute(f"SELECT {', '.join(CONFIRMATION_COLUMNS)} FROM ({statement('apply_confirmations')})").fetchall()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_daily_run_publishes_the_corrected_fact(spark, request, tables, scratch_dir):
    root = request.getfixturevalue(tables)
    marts, ledger = os.path.join(scratch_dir, "marts"), os.path.join(scratch_dir, "ledger")
    seed_ledger(read_feed(spark, root, "confirmed_ledger"), ledger)
    seeded = read_ledger(spark, ledger).count()
    expected = normalised(expected_fact(root))

    def run(**options):
        fact, report = daily.daily_run(spark, root, marts, ledger, **options)
        assert normalised(map(tuple, fact.select(*CONFIRMATION_COLUMNS).collect())) == expected
        return {r.step: r for r in report.collect()}

    never = TableCheck("never_passes", lambda t: t["reconciliation_bridge"])
    blocked = run(own_checks=[never])
    assert (blocked["publish"].status, blocked["publish"].detail) == ("blocked", "never_passes")
    assert sinks.current_run(spark, marts) is None
    appended = read_ledger(spark, ledger).count() - seeded
    assert blocked["ledger"].detail == f"{appended} rows appended to {seeded}"

    # The same decisions again append nothing and change nothing.
    published = run()
    assert published["publish"].status == "published", published["publish"].detail
    assert published["ledger"].detail.startswith("0 rows")
    queue = sinks.read_mart(spark, marts, "review_queue")
    decided = read_ledger(spark, ledger)
    assert queue.join(decided, "appointment_id", "left_semi").count() == 0
    assert queue.count() == sum(row[3] == "flagged_dq" for row in expected)
    confirmed = sinks.read_mart(spark, marts, "confirmed_reviews").count()
    assert confirmed == sum(row[6] for row in expected)

    current = sinks.current_run(spark, marts)
    assert run(own_checks=[never])["publish"].status == "blocked"
    assert sinks.current_run(spark, marts) == current


def test_daily_run_stops_on_stale_feeds(spark, sf0001, scratch_dir):
    late = dt.datetime(2025, 3, 1, 6, 0)
    marts, ledger = os.path.join(scratch_dir, "marts"), os.path.join(scratch_dir, "ledger")
    fact, report = daily.daily_run(spark, sf0001, marts, ledger, as_of=late)
    assert fact is None and [(r.step, r.status) for r in report.collect()] == [("freshness", "error")]
    assert os.listdir(scratch_dir) == []


def test_untrusted_slots_carry_a_reason(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, 7, "attended", old), (1, 7, "no_show", new), (1, 7, "no_show", new),
        (2, 7, "attended", new), (2, 7, None, new), (2, 7, "attended", old),
        (3, None, "attended", new), (4, 8, "attended", new), (5, 8, "attended", old), (5, 7, "attended", new),
        (6, 7, "attended", None), (6, 7, "no_show", old),
    ]
    appts = spark.createDataFrame(rows, "appointment_id long, patient_id long, status string, loaded_at timestamp_ntz")
    patients = spark.createDataFrame([(7,), (7,), (None,)], "patient_id long")
    found = {r.appointment_id: (r.status, r.reason) for r in latest_slots(appts, patients).collect()}
    assert found.pop(2)[1] == "conflicting_rows"
    assert found == {
        1: ("no_show", None), 3: ("attended", "no_patient"), 4: ("attended", "unknown_patient"),
        5: ("attended", None), 6: ("no_show", None),
    }


def test_only_flagged_slots_are_shuffled_to_meet_the_ledger(spark, sf0001, scratch_dir):
    feeds = StagedFeeds(spark, sf0001)
    feeds.fact.write.parquet(f"{scratch_dir}/fact")
    fact = spark.read.schema(feeds.fact.schema).parquet(f"{scratch_dir}/fact")
    found, expected = corrected_stored_fact(fact, feeds.ledger), corrected_fact(fact, feeds.ledger)
    assert found.filter("is_human_confirmed").count() > 0
    assert found.columns == expected.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    assert "EqualNullSafe(final_status,flagged_dq)" in plan_text(found)

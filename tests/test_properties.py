"""Properties of the slot rules over generated feeds (Hypothesis).

Every generated row is made up for the test: small sets of slots with
statuses drawn from clean, mis-keyed and unknown spellings, random forward
and backward links (some dangling, some to other patients), repeated rows,
and billing lines on random slots.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attendlens.functions import policy as P
from attendlens.operators import marts, review, staging
from attendlens.operators.facts import build_facts, fact_appointments
from attendlens.sources import feeds as S

STATUSES = [
    "attended", " Attended ", "no_show", "Missed", "no-show", "cancelled", "CANCELLED", "rescheduled",
    " Rescheduled ", "pending", "\tno_show", "?", None,
]
REASONS = [None, "patient_request", " Weather ", "clinic_cancelled", "transport", ""]
LINE_TYPES = ["office_visit", "No_Show_Fee", "late_cancel_fee", " office_visit", "lab_panel", None]
BASE = dt.datetime(2024, 5, 1, 9, 0)

slot_rows = st.lists(
    st.tuples(
        st.integers(1, 25),  # slot id (repeats allowed)
        st.integers(1, 4),  # patient
        st.sampled_from(STATUSES),
        st.sampled_from(REASONS),
        st.one_of(st.none(), st.integers(1, 30)),  # forward link
        st.one_of(st.none(), st.integers(1, 30)),  # backward link
        st.integers(0, 40),  # day offset
    ),
    min_size=1,
    max_size=30,
)
billing_rows = st.lists(
    st.tuples(st.integers(1, 30), st.sampled_from(LINE_TYPES), st.integers(1, 300)), max_size=15
)

SETTINGS = settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def _slots(spark, rows):
    data = [
        (i, p, 1, "North", "Follow_Up", BASE + dt.timedelta(days=d), BASE, None, None, r, to, frm, s, BASE)
        for i, p, s, r, to, frm, d in rows
    ]
    return staging.stage_appointments(spark.createDataFrame(data, S.APPOINTMENTS))


def _billing(spark, rows):
    from decimal import Decimal

    data = [
        (n, slot, 1, t, Decimal(amount), Decimal(0), Decimal(amount), BASE, BASE, BASE)
        for n, (slot, t, amount) in enumerate(rows)
    ]
    return staging.stage_billing(spark.createDataFrame(data, S.BILLING_LINES))


@pytest.fixture(scope="module")
def dims(spark):
    patients = staging.stage_patients(
        spark.createDataFrame([(p, 1980, "F", "plan", "North", BASE) for p in range(1, 5)], S.PATIENTS)
    )
    doctors = staging.stage_doctors(
        spark.createDataFrame([(1, "Dr", "Cardiology", "North", BASE, True)], S.DOCTORS)
    )
    return patients, doctors


def _statuses(fact):
    return sorted(
        ((r.appointment_id, r.final_status, r.is_true_no_show, r.is_intended_visit) for r in fact.collect()),
        key=str,
    )


@SETTINGS
@given(rows=slot_rows, lines=billing_rows)
def test_each_slot_gets_one_status_and_billing_never_changes_it(spark, dims, rows, lines):
    patients, doctors = dims
    appts = _slots(spark, rows)
    with_billing = fact_appointments(build_facts(appts, _billing(spark, lines), patients, doctors))
    without_billing = fact_appointments(build_facts(appts, _billing(spark, []), patients, doctors))
    got = with_billing.collect()
    assert all(r.final_status in P.CANONICAL_STATUSES for r in got)
    # Only slots keyed as rescheduled can meet chain rows; every other slot id
    # keeps exactly as many fact rows as it has input rows.
    keyed = {i for i, _, s, *_ in rows if s is not None and s.strip(" ").lower() == "rescheduled"}
    inputs = Counter(r[0] for r in rows)
    outputs = Counter(r.appointment_id for r in got)
    assert set(outputs) == set(inputs)
    assert all(outputs[i] == n for i, n in inputs.items() if i not in keyed)
    assert _statuses(with_billing) == _statuses(without_billing)


@SETTINGS
@given(rows=slot_rows)
def test_raw_minus_true_no_shows_are_the_linked_no_shows(spark, dims, rows):
    patients, doctors = dims
    fact = fact_appointments(build_facts(_slots(spark, rows), _billing(spark, []), patients, doctors))
    b = marts.reconciliation_bridge(fact).first()
    assert b.raw_no_show_count - b.true_no_show_count == b.misflagged_reschedule_count
    status_total = (
        b.attended_count + b.raw_no_show_count + b.rescheduled_count + b.cancelled_patient_count
        + b.cancelled_clinic_count + b.cancelled_unknown_count + b.flagged_dq_count
    )
    assert status_total == b.total_slots


@SETTINGS
@given(rows=slot_rows, data=st.data())
def test_row_order_is_irrelevant(spark, dims, rows, data):
    patients, doctors = dims
    shuffled = data.draw(st.permutations(rows))
    a = fact_appointments(build_facts(_slots(spark, rows), _billing(spark, []), patients, doctors))
    b = fact_appointments(build_facts(_slots(spark, shuffled), _billing(spark, []), patients, doctors))
    assert _statuses(a) == _statuses(b)


@SETTINGS
@given(rows=slot_rows, picks=st.lists(st.tuples(st.integers(1, 25), st.sampled_from(P.DECISION_STATUSES)), max_size=8))
def test_replaying_reviews_appends_nothing(spark, dims, rows, picks):
    patients, doctors = dims
    facts = build_facts(_slots(spark, rows), _billing(spark, []), patients, doctors)
    as_of = BASE + dt.timedelta(days=60)
    decisions = spark.createDataFrame(
        [(slot, status, f"rv{n % 3}", BASE + dt.timedelta(hours=n)) for n, (slot, status) in enumerate(picks)],
        S.REVIEW_DECISIONS,
    )
    queue = review.review_queue(facts, as_of)
    chosen = review.choose_decisions(decisions, queue, as_of)
    first = review.ledger_additions(chosen, spark.createDataFrame([], S.CONFIRMED_LEDGER), as_of)
    ledger = spark.createDataFrame(first.collect(), S.CONFIRMED_LEDGER)
    ids = [r.appointment_id for r in ledger.collect()]
    assert len(ids) == len(set(ids))
    assert review.ledger_additions(chosen, ledger, as_of).count() == 0
    assert set(ids) <= {r.appointment_id for r in queue.select("appointment_id").collect()}
    assert ledger.filter(F.col("confirmed_status").isin(*P.DECISION_STATUSES)).count() == len(ids)

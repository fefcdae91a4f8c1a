"""Hand-derived golden case covering every row of the slot classification.

The input (made up for the tests) is in ``tests/golden_data.py``. The
expected values were worked out by hand from the status rules, not by
running the code.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from attendlens.operators import checks, marts, review
from attendlens.operators.facts import fact_appointments
from attendlens.plans.publish import build_mart_frames
from attendlens.sources import feeds as S
from tests.golden_data import AS_OF

def test_final_statuses_and_flags(golden):
    rows = {r.appointment_id: r for r in fact_appointments(golden["facts"]).collect()}
    expected = {
        1: ("attended", False, True), 2: ("no_show", True, True), 3: ("no_show", True, True),
        4: ("no_show", True, True), 5: ("no_show", False, True), 6: ("attended", False, True),
        7: ("cancelled_patient", False, False), 8: ("cancelled_clinic", False, False),
        9: ("cancelled_unknown", False, False), 10: ("flagged_dq", False, True),
        11: ("rescheduled", False, False), 12: ("rescheduled", False, False), 13: ("attended", False, True),
        14: ("flagged_dq", False, True), 15: ("flagged_dq", False, False), 16: ("flagged_dq", False, False),
        17: ("attended", False, True), 18: ("flagged_dq", False, False), 19: ("attended", False, True),
        20: ("flagged_dq", False, True), 21: ("flagged_dq", False, True), 22: ("cancelled_clinic", False, False),
        23: ("attended", False, True), 24: ("attended", False, True),
    }
    assert len(rows) == 24
    for slot, (status, true_no_show, intended) in expected.items():
        r = rows[slot]
        assert (r.final_status, r.is_true_no_show, r.is_intended_visit) == (status, true_no_show, intended), slot
    assert (rows[11].is_chain_validated, rows[11].is_broken_chain) == (True, False)
    assert (rows[16].is_chain_validated, rows[16].is_broken_chain) == (False, False)
    assert (rows[15].is_chain_validated, rows[15].is_broken_chain) == (False, True)
    assert (rows[14].is_chain_validated, rows[14].is_broken_chain) == (False, True)
    assert rows[1].is_chain_validated is None
    assert rows[3].day_of_week == 0
    assert rows[24].specialty is None and rows[24].provider_name is None
    assert rows[10].total_billed == Decimal("125.00") and rows[10].billing_line_count == 2
    assert rows[2].total_billed == Decimal("0.00") and rows[2].billing_line_count == 1
    assert rows[6].age_band == "18_34" and rows[22].age_band == "65_plus"


def test_bridge(golden):
    b = marts.reconciliation_bridge(fact_appointments(golden["facts"])).first()
    assert (b.total_slots, b.intended_visits, b.attended_count, b.raw_no_show_count, b.true_no_show_count) == (
        24, 15, 7, 4, 3)
    assert (b.rescheduled_count, b.cancelled_patient_count, b.cancelled_clinic_count,
            b.cancelled_unknown_count, b.flagged_dq_count) == (2, 1, 2, 1, 7)
    assert (b.misflagged_reschedule_count, b.misflagged_cancel_count) == (1, 1)
    assert (b.ops_dashboard_rate_pct, b.true_no_show_rate_pct, b.gap_pct) == (16.67, 20.0, -3.33)
    assert (b.gap_misflagged_reschedules_pct, b.gap_misflagged_cancels_pct, b.gap_flagged_dq_pct) == (
        4.17, 4.17, 29.17)
    assert b.worst_case_rate_pct == 45.45


def test_monthly_mart(golden):
    rows = marts.no_show_by_month(fact_appointments(golden["facts"])).collect()
    assert len(rows) == 2
    march, april = rows
    assert (march.total_appointments, march.intended_visits) == (23, 14)
    assert (march.true_no_show_rate_pct, march.attended_rate_pct) == (21.43, 42.86)
    assert (march.reschedule_rate_pct, march.cancellation_rate_pct) == (8.7, 13.04)
    assert april.specialty is None and april.attended_rate_pct == 100.0


def test_engagement(golden):
    rows = {r.patient_id: r for r in marts.patient_engagement(fact_appointments(golden["facts"])).collect()}
    expected = {
        1: (5, 5, 40.0, 60.0, 0.0, "high_risk"),
        2: (4, 4, 25.0, 50.0, 0.0, "medium_risk"),
        3: (4, 1, 0.0, 0.0, 0.0, "no_history"),
        4: (4, 2, 0.0, 50.0, 50.0, "no_history"),
        5: (6, 3, 0.0, 33.33, 0.0, "no_history"),
        6: (1, 0, None, None, 0.0, "no_history"),
    }
    assert set(rows) == set(expected)
    for pid, values in expected.items():
        r = rows[pid]
        got = (r.total_appointments, r.intended_visits, r.no_show_rate_pct, r.attended_rate_pct,
               r.reschedule_rate_pct, r.engagement_risk)
        assert got == values, pid


def test_queue_reasons_and_hints(golden):
    queue = {r.appointment_id: r for r in review.review_queue(golden["facts"], AS_OF).collect()}
    assert sorted(queue) == [10, 14, 15, 16, 18, 20, 21]
    reasons = {k: v.dq_reason for k, v in queue.items()}
    assert reasons == {
        10: "other", 14: "status_rescheduled_no_link", 15: "broken_chain", 16: "other",
        18: "broken_chain", 20: "link_present_no_rescheduled_status", 21: "other",
    }
    assert queue[10].billing_hint == "likely_attended"
    assert queue[14].billing_hint == "likely_no_show"
    assert queue[15].billing_hint == "likely_late_cancel"
    assert queue[16].billing_hint == "no_billing_signal"
    assert all(r.queue_generated_at == AS_OF and r.is_reviewed is False for r in queue.values())


def test_all_sixteen_assertions_pass(golden):
    frames = build_mart_frames(golden["facts"], AS_OF)
    report = checks.data_assertions(
        golden["patients"], golden["doctors"], frames["fact_appointments"], frames["review_queue"],
        frames["patient_engagement"], frames["reconciliation_bridge"],
    ).collect()
    assert len(report) == 16
    assert {r.test_name: r.failing_rows for r in report} == {r.test_name: 0 for r in report}
    assert frames["confirmed_reviews"].count() == 0


def test_confirming_a_flagged_slot_twice_adds_one_ledger_row(spark, golden):
    # Made-up reviewer decisions for the test: slot 14 confirmed as a no-show twice.
    decisions = spark.createDataFrame(
        [(14, "no_show", "rv_a", dt.datetime(2024, 4, 1, 10)), (14, " NO_SHOW ", "rv_b", dt.datetime(2024, 4, 1, 11))],
        S.REVIEW_DECISIONS,
    )
    empty_ledger = spark.createDataFrame([], S.CONFIRMED_LEDGER)
    queue = review.review_queue(golden["facts"], AS_OF)
    chosen = review.choose_decisions(decisions, queue, AS_OF)
    added = review.ledger_additions(chosen, empty_ledger, AS_OF)
    rows = added.collect()
    assert [(r.appointment_id, r.confirmed_status, r.confirmed_by) for r in rows] == [(14, "no_show", "rv_a")]
    ledger = added
    assert review.ledger_additions(chosen, ledger, AS_OF).count() == 0
    corrected = review.apply_confirmations(fact_appointments(golden["facts"]), ledger)
    totals = corrected.agg(
        F.count_if("is_true_no_show").alias("true"), F.count_if("is_intended_visit").alias("intended")
    ).first()
    assert (totals.true, totals.intended) == (4, 15)
    assert review.open_queue(queue, ledger, AS_OF).count() == 6

"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from attendlens.operators import billing, capacity, links, marts, returns, review, roster

DAY = dt.timedelta(days=1)
MAY = dt.datetime(2024, 5, 1)
MONDAY = dt.datetime(2024, 5, 6)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clinic_rate_trend_compares_neighbouring_months_only(spark):
    march, april, june = (dt.datetime(2024, m, 1) for m in (3, 4, 6))
    seen, missed, moved = ("attended", True, False), ("no_show", True, True), ("rescheduled", False, False)
    fact = spark.createDataFrame(
        [("north", march, *s) for s in (seen, seen, missed)]
        + [("north", april, *s) for s in (seen, missed, moved)]
        + [("north", june, *missed), (None, march, *moved), (None, april, *seen)],
        "location string, appointment_month timestamp_ntz, final_status string, is_intended_visit boolean, is_true_no_show boolean",
    )
    assert rows(marts.clinic_rate_trend(fact)) == sorted([
        ("north", march, 33.33, 33.33, None),
        ("north", april, 33.33, 50.0, 16.67),
        ("north", june, 100.0, 100.0, None),
        (None, march, 0.0, None, None),
        (None, april, 0.0, 0.0, None),
    ], key=repr)


def test_lead_time_bands_at_their_edges(spark):
    hour = dt.timedelta(hours=1)
    ahead = [-hour, DAY - hour, DAY, 8 * DAY - hour, 8 * DAY, 31 * DAY - hour, 31 * DAY, 91 * DAY - hour, 91 * DAY]
    slots = [(MAY - a, MAY, True, i % 2 == 0) for i, a in enumerate(ahead)]
    fact = spark.createDataFrame(
        [*slots, (None, MAY, True, True), (MAY, MAY, False, False)],
        "booked_at timestamp_ntz, scheduled_for timestamp_ntz, is_intended_visit boolean, is_true_no_show boolean",
    )
    assert rows(marts.no_show_by_lead_time(fact)) == [
        ("1_7", 2, 1, 50.0), ("31_90", 2, 1, 50.0), ("8_30", 2, 1, 50.0), ("over_90", 1, 1, 100.0),
        ("same_day", 2, 1, 50.0), ("unknown", 1, 1, 100.0),
    ]


def test_reviewer_workload_counts_changes_across_reviewers(spark):
    decisions = spark.createDataFrame(
        [
            (1, " Attended", "ana", MONDAY), (1, "attended", "ana", MONDAY + DAY),  # the same decision twice
            (2, "attended", "ana", MONDAY), (2, "no_show", "ben", MONDAY + 6 * DAY),  # a Sunday
            (3, None, "ben", MONDAY + 7 * DAY), (3, "no_show", "ben", MONDAY + 7 * DAY),
        ],
        "appointment_id long, confirmed_status string, confirmed_by string, confirmed_at timestamp_ntz",
    )
    assert rows(review.reviewer_workload(decisions)) == sorted([
        ("ana", MONDAY, 3, 2, 1), ("ben", MONDAY, 1, 1, 1), ("ben", MONDAY + 7 * DAY, 2, 1, 1)
    ], key=repr)


def test_queue_aging_bands_at_their_edges(spark):
    queue = spark.createDataFrame([("unlinked", age) for age in (0, 6, 7, 30, 31, 90, 91)], "dq_reason string, age_days int")
    assert rows(review.queue_aging(queue)) == [
        ("unlinked", "31_90", 2), ("unlinked", "7_30", 2), ("unlinked", "over_90", 1), ("unlinked", "under_7", 2)
    ]


def test_the_latest_registration_wins(spark):
    patients = spark.createDataFrame(
        [
            (1, 1980, "f", "plan_b", "north", MAY, "a"), (1, 1981, "f", "plan_a", "north", MAY + DAY, "b"),
            (2, 1970, "m", "plan_b", "north", MAY, "a"), (2, 1971, "m", "plan_a", "south", MAY, "b"),  # a tie: the plan decides
            (2, 1972, "m", None, "north", MAY, "c"),
            (3, 1960, "f", "plan_a", None, None, "a"), (3, 1961, "f", "plan_b", None, MAY, "b"),
        ],
        "patient_id long, birth_year int, sex string, insurance_plan string, home_location string, "
        "registered_at timestamp_ntz, age_band string",
    )
    found = roster.patient_roster_dedup(patients).select("patient_id", "birth_year", "age_band", "versions")
    assert rows(found) == [(1, 1981, "b", 2), (2, 1971, "b", 3), (3, 1961, "b", 2)]


def test_billing_conflicts_name_the_first_that_applies(spark):
    cases = [
        ("no_show", True, True, False, "office_visit_on_no_show"), ("no_show", False, True, True, None),
        ("attended", True, True, True, "no_show_fee_on_attended"), ("attended", True, False, True, "late_fee_on_attended"),
        ("rescheduled", False, False, True, "charge_on_rescheduled"), ("rescheduled", False, False, False, None),
        ("cancelled_clinic", True, False, True, "office_visit_on_cancelled"), ("cancelled_patient", False, True, True, None),
        ("flagged_dq", True, True, True, None),
    ]
    fact = spark.createDataFrame(
        [(i, "north", status, Decimal("10.00"), *flags) for i, (status, *flags, _) in enumerate(cases)],
        "appointment_id long, location string, final_status string, total_billed decimal(18,2), "
        "has_office_visit_charge boolean, has_no_show_fee boolean, has_late_cancel_fee boolean",
    )
    found = billing.billing_status_conflicts(fact).select("appointment_id", "conflict")
    assert rows(found) == [(i, c[-1]) for i, c in enumerate(cases) if c[-1]]


def test_orphan_lines_by_month_of_service(spark):
    lines = spark.createDataFrame(
        [
            (1, Decimal("5.00"), MAY), (9, Decimal("7.50"), MAY + DAY), (9, None, MAY + 30 * DAY),
            (None, Decimal("-2.50"), MAY), (8, None, MAY + 31 * DAY),
        ],
        "appointment_id long, billed_amount decimal(18,2), service_at timestamp_ntz",
    )
    known = spark.createDataFrame([(1,), (1,), (None,)], "appointment_id long")
    assert rows(billing.orphan_billing(lines, known)) == sorted([
        (MAY, 3, 1, Decimal("5.00")), (dt.datetime(2024, 6, 1), 1, 0, None)
    ], key=repr)


def test_each_link_falls_in_one_class(spark):
    slots = spark.createDataFrame(
        [
            (1, 7, "moved", 2, None), (2, 7, "kept", None, 1),  # valid both ways
            (3, 7, "moved", 99, None),  # no such slot
            (4, 7, "moved", 5, None), (5, 8, "kept", None, 4),  # another patient
            (6, 7, "moved", 2, None),  # its target names slot 1
            (10, None, "moved", 11, None), (11, None, "kept", None, 10),  # no patient to compare
            (12, 7, "unlinked", None, None),
        ],
        "appointment_id long, patient_id long, raw_status string, rescheduled_to_id long, rescheduled_from_id long",
    ).selectExpr("*", "'north' AS location")
    assert rows(links.link_integrity(slots)) == [
        ("north", "kept", 0, 0, 0, 0, 0, 3, 1, 0, 2, 0, 33.33),
        ("north", "moved", 5, 1, 1, 2, 1, 0, 0, 0, 0, 0, 20.0),
        ("north", "unlinked", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, None),
    ]


def test_provider_hours_by_what_became_of_the_booking(spark):
    places = [
        (1, 7, 60, None), (2, 7, 30, 10), (2, 7, 30, 10),  # one place sent twice
        (3, 7, 30, 11), (4, 7, 15, 12), (5, 7, 45, 99), (6, 7, None, 10), (7, 8, 60, 12),
    ]
    found = capacity.provider_utilisation(
        spark.createDataFrame(
            [(i, doctor, MONDAY + 6 * DAY, length, slot) for i, doctor, length, slot in places],
            "place_id long, doctor_id long, starts_at timestamp_ntz, length_minutes int, appointment_id long",
        ),
        spark.createDataFrame(
            [(10, " Attended"), (11, "cancelled"), (11, "no_show"), (12, "Cancelled "), (12, "rescheduled")],
            "appointment_id long, status string",
        ),
        spark.createDataFrame([(7, True), (7, False), (8, None)], "doctor_id long, is_active boolean"),
    )
    assert rows(found) == [(7, MONDAY, True, 3.0, 1.75, 0.5, 1.25), (8, MONDAY, False, 1.0, 0.0, 0.0, 1.0)]


def test_uncharged_visits_and_the_usual_amount(spark):
    slots = [
        (1, 1, "x", MAY, "attended"), (2, 2, "x", MAY, "attended"), (3, 2, "x", MAY, "no_show"),  # 3 is 2, booked twice
        (4, 3, "x", MAY, "attended"), (5, 4, "x", MAY + DAY, "attended"), (6, 5, "y", MAY, "attended"), (7, 6, "x", MAY, "no_show"),
    ]
    appts = spark.createDataFrame(
        [(i, patient, 1, "north", kind, at, status) for i, patient, kind, at, status in slots],
        "appointment_id long, patient_id long, doctor_id long, location string, appointment_type string, "
        "scheduled_for timestamp_ntz, canonical_status string",
    )
    lines = spark.createDataFrame(
        [(1, 1, " Office_Visit", 100.0), (1, 1, " Office_Visit", 100.0), (2, 3, "office_visit", 900.0), (3, 5, "office_visit", 50.0),
         (4, 4, "lab_panel", 10.0)],
        "billing_id long, appointment_id long, line_type string, billed_amount double",
    ).withColumn("billed_amount", F.col("billed_amount").cast("decimal(18,2)"))
    found = billing.missing_charges(appts, lines, MAY + 90 * DAY).select("appointment_id", "expected_amount")
    assert rows(found) == [(4, 75.0), (6, None)]


def test_returns_after_visits_with_a_whole_horizon(spark):
    visits = [
        (1, 1, MAY, "no_show", None), (2, 1, MAY + 30 * DAY, "attended", None),  # back on the last day
        (3, 2, MAY, "no_show", None), (4, 2, MAY + 31 * DAY, "attended", None),  # a day late
        (5, 3, MAY, "attended", None), (6, 3, MAY, "attended", None),  # at the same time, so no return
        (7, 4, MAY, "no_show", 8),  # moved, so not missed
    ]
    appts = spark.createDataFrame(
        [(i, patient, "North ", at, status, to) for i, patient, at, status, to in visits],
        "appointment_id long, patient_id long, location string, scheduled_for timestamp_ntz, canonical_status string, "
        "rescheduled_to_id long",
    )
    patients = spark.createDataFrame([(3, "U", None, None)], "patient_id long, sex string, birth_year int, home_location string")
    found = returns.patient_return_rates(appts, patients, MAY + 59 * DAY, horizons=(30,))
    assert rows(found) == [("north", False, "missed", 30, 2, 1, 50.0), ("north", True, "attended", 30, 2, 0, 0.0)]

"""A hand-made golden case: 7 patients, 3 providers, 24 slots and 8 billing lines.

All rows are made up for the tests. They cover every row of the slot
classification; the expected values in the tests were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from attendlens.operators import staging
from attendlens.operators.facts import build_facts
from attendlens.sources import feeds as S

AS_OF = dt.datetime(2024, 4, 2, 6, 0)


def _slot(i, patient, status, reason=None, to=None, frm=None, day=None, doctor=1):
    when = dt.datetime(2024, 3, i, 9, 0) if day is None else day
    return (i, patient, doctor, "North", "Follow_Up", when, when - dt.timedelta(days=3), None, None,
            reason, to, frm, status, when)


SLOTS = [
    _slot(1, 1, " Attended "),
    _slot(2, 1, "no_show"),
    _slot(3, 1, "Missed"),
    _slot(4, 2, "no-show", "patient_request"),
    _slot(5, 2, "no_show", to=6),
    _slot(6, 2, "attended", frm=5),
    _slot(7, 3, "cancelled", " Patient_Request "),
    _slot(8, 3, "cancelled", "weather"),
    _slot(9, 3, "cancelled"),
    _slot(10, 3, "cancelled", "transport"),
    _slot(11, 4, "rescheduled", to=12),
    _slot(12, 4, "rescheduled", to=13, frm=11),
    _slot(13, 4, "attended", frm=12),
    _slot(14, 4, "rescheduled"),
    _slot(15, 5, "rescheduled", to=999),
    _slot(16, 5, "rescheduled", to=17),
    _slot(17, 5, "attended", frm=15),
    _slot(18, 5, "rescheduled", to=19),
    _slot(19, 1, "attended", frm=18),
    _slot(20, 5, "pending", to=998),
    _slot(21, 5, None, to=997),
    _slot(22, 6, "cancelled", "clinic_cancelled"),
    _slot(23, 1, "attended", day=dt.datetime(2024, 3, 1, 9, 0)),
    _slot(24, 2, "attended", day=dt.datetime(2024, 4, 1, 9, 0), doctor=99),
]

PATIENTS = [
    (1, 2007, "f", "Plan_A", "North", dt.datetime(2020, 1, 1)),
    (2, 2006, "M", "Plan_A", "North", dt.datetime(2020, 1, 1)),
    (3, 1989, "F", "Plan_B", "north", dt.datetime(2020, 1, 1)),
    (4, 1974, "m", "Plan_B", "North", dt.datetime(2020, 1, 1)),
    (5, 1959, "U", "Plan_C", "North", dt.datetime(2020, 1, 1)),
    (6, None, "female", None, None, dt.datetime(2020, 1, 1)),
    (7, 1990, "X", "Plan_C", "North", dt.datetime(2020, 1, 1)),
]

DOCTORS = [
    (1, "Dr One", "Cardiology", "North", dt.datetime(2010, 1, 1), True),
    (2, "Dr Two", "Pediatrics", "North", dt.datetime(2010, 1, 1), False),
    (3, "Dr Three", None, "North", dt.datetime(2010, 1, 1), None),
]

MARCH, APRIL = dt.datetime(2024, 3, 5), dt.datetime(2024, 4, 5)
BILLING = [
    (1, 1, 1, "Office_Visit", Decimal("150.00"), Decimal("120.00"), Decimal("30.00"), MARCH, MARCH, MARCH),
    (2, 10, 3, "office_visit", Decimal("100.00"), Decimal("80.00"), Decimal("20.00"), MARCH, MARCH, MARCH),
    (3, 10, 3, "no_show_fee", Decimal("25.00"), Decimal("0.00"), Decimal("25.00"), MARCH, APRIL, APRIL),
    (4, 14, 4, "NO_SHOW_FEE", Decimal("25.00"), Decimal("0.00"), Decimal("25.00"), MARCH, MARCH, MARCH),
    (5, 15, 5, "late_cancel_fee", Decimal("15.00"), Decimal("0.00"), Decimal("15.00"), MARCH, None, MARCH),
    (6, 16, 5, " office_visit", Decimal("100.00"), Decimal("80.00"), Decimal("20.00"), MARCH, MARCH, MARCH),
    (7, 2, 1, "no_show_fee", None, None, None, MARCH, MARCH, MARCH),
    (8, 777, 1, "office_visit", Decimal("90.00"), Decimal("70.00"), Decimal("20.00"), MARCH, MARCH, MARCH),
]


def build_golden(spark) -> dict:
    appts = staging.stage_appointments(spark.createDataFrame(SLOTS, S.APPOINTMENTS))
    billing = staging.stage_billing(spark.createDataFrame(BILLING, S.BILLING_LINES))
    patients = staging.stage_patients(spark.createDataFrame(PATIENTS, S.PATIENTS))
    doctors = staging.stage_doctors(spark.createDataFrame(DOCTORS, S.DOCTORS))
    facts = build_facts(appts, billing, patients, doctors).cache()
    return {"facts": facts, "patients": patients, "doctors": doctors, "billing": billing}

"""Overbooking and the research extract against exact computations on small and given tables."""

from __future__ import annotations

import datetime as dt
import hmac
from collections import defaultdict
from fractions import Fraction
from math import comb

import pytest

from attendlens.operators.capacity import extra_bookings, overbooking_plan
from attendlens.operators.extract import research_extract
from attendlens.plans import jobs
from attendlens.plans.expected_sql import statement
from tests.compare import duckdb_rows


def _risk(typical: int, extra: int, rate: Fraction) -> Fraction:
    """Probability that more than ``typical`` of ``typical + extra`` patients turn up."""
    n = typical + extra
    return sum(comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(typical + 1, n + 1))


@pytest.mark.parametrize("typical", [1, 2, 7, 60])
@pytest.mark.parametrize("rate", [Fraction(1, 9), Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_extra_bookings_are_the_most_within_the_risk(typical, rate):
    extra = extra_bookings(typical, float(rate), 0.05)
    assert _risk(typical, extra, rate) <= 0.05 < _risk(typical, extra + 1, rate)


def test_extra_bookings_at_the_ends():
    assert extra_bookings(3, 0.0, 0.05) is None
    assert extra_bookings(20_000, 0.9, 0.05) > 2000  # no underflow


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_overbooking_plan_counts_sessions(spark, request, tables):
    root = request.getfixturevalue(tables)
    sql = f"""WITH stage_appointments AS ({statement('stage_appointments')})
        SELECT DISTINCT appointment_id, lower(trim(location, ' ')), scheduled_for, canonical_status = 'attended'
        FROM stage_appointments WHERE location IS NOT NULL AND scheduled_for IS NOT NULL AND
            (canonical_status = 'attended' OR (canonical_status = 'no_show' AND rescheduled_to_id IS NULL))"""
    sessions = defaultdict(list)
    for _, clinic, at, attended in duckdb_rows(root, sql)[1]:
        sessions[clinic, at.isoweekday() % 7, "am" if at.hour < 12 else "pm"].append((at.date(), attended))
    rows = jobs.overbooking_plan(spark, root).collect()
    assert {(r.clinic, r.day_of_week, r.half_day) for r in rows} == set(sessions) and len(rows) == len(sessions)
    for r in rows:
        visits = sessions[r.clinic, r.day_of_week, r.half_day]
        rate = Fraction(sum(a for _, a in visits), len(visits))
        per_date = Fraction(len(visits), len({d for d, _ in visits}))
        assert (r.visits, r.typical_bookings) == (len(visits), int(per_date + Fraction(1, 2)))
        assert r.show_rate == pytest.approx(float(rate))
        if rate:
            assert _risk(r.typical_bookings, r.extra_bookings, rate) <= 0.05
            assert _risk(r.typical_bookings, r.extra_bookings + 1, rate) > 0.05
        else:
            assert r.extra_bookings is None


def test_extract_hides_rare_combinations(spark):
    """Patients 1-3 share their attributes, 4 and 5 have rare ones, 6's records disagree on the sex."""
    at, key = dt.datetime(2024, 5, 17, 9), b"made up for the test"
    visits = [(i * 10 + n, i, at, "attended") for i in range(1, 7) for n in range(2)]
    visits += [visits[0], (999, None, at, "attended"), (998, 77, None, "no_show")]
    appts = spark.createDataFrame(
        visits, "appointment_id long, patient_id long, scheduled_for timestamp_ntz, canonical_status string"
    )
    people = [(i, "18_34", "F", "north") for i in (1, 2, 3, 3)] + [(4, "65_plus", "M", "south"), (5, "65_plus", "F", None)]
    people += [(6, "18_34", "F", "north"), (6, "18_34", None, "north"), (8, "35_49", "M", "south")]
    patients = spark.createDataFrame(people, "patient_id long, age_band string, sex string, home_location string")

    def extracted(min_patients):
        rows = research_extract(appts, patients, key, min_patients).collect()
        return sorted((r.patient_code, r.age_band, r.sex, r.home_location, r.visit_month, r.canonical_status) for r in rows)

    def coded(patient, *rest):
        return (hmac.new(key, str(patient).encode(), "sha256").hexdigest(), *rest)

    month = dt.datetime(2024, 5, 1)
    common = [coded(i, "18_34", "F", "north", month, "attended") for i in (1, 2, 3) for _ in range(2)]
    other = [coded(i, "other", "other", "other", month, "attended") for i in (4, 5, 6) for _ in range(2)]
    other.append(coded(77, "other", "other", "other", None, "no_show"))
    assert extracted(3) == sorted(common + other)
    # All seven patients together are still too few.
    assert extracted(8) == []
    with pytest.raises(ValueError):
        research_extract(appts, patients, b"short")


def test_overbooking_refuses_certain_risk(spark, odd):
    with pytest.raises(ValueError):
        overbooking_plan(spark.createDataFrame([], "location string"), max_risk=1.0)


def test_extract_of_given_tables_shares_no_small_group(spark, sf001):
    groups = defaultdict(set)
    for r in jobs.research_extract(spark, sf001).collect():
        groups[r.age_band, r.sex, r.home_location].add(r.patient_code)
    assert groups and min(map(len, groups.values())) >= 11

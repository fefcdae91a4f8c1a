"""Moves found without their links, and rates that allow for few visits."""

from __future__ import annotations

import datetime as dt
from math import exp, lgamma

import numpy as np
import pytest

from attendlens.functions.beta import beta_point, beta_share, log_gamma
from attendlens.operators.links import relink_moves
from attendlens.operators.steady_rates import steady_rates
from attendlens.plans import jobs

SLOTS = (
    "appointment_id long, patient_id long, doctor_id long, location string, appointment_type string, "
    "scheduled_for timestamp_ntz, booked_at timestamp_ntz, loaded_at timestamp_ntz, canonical_status string, "
    "rescheduled_to_id long, rescheduled_from_id long"
)


def day(number, hour=9):
    return dt.datetime(2024, 3, 1) + dt.timedelta(days=number, hours=hour)


def test_moves_are_found_without_links(spark):
    def slot(number, patient, status, due, booked, loaded, to=None, back=None, clinic="North", doctor=1):
        return (number, patient, doctor, clinic, "visit", due, booked, loaded, status, to, back)

    rows = [
        slot(1, 1, "no_show", day(20), day(1), day(5, 5)),  # moved on day 4, no links
        slot(2, 1, "attended", day(30), day(4), day(31, 5), clinic=" north "),
        slot(3, 2, "rescheduled", day(20), day(1), day(5, 5), to=4),  # moved, links in both directions
        slot(4, 2, "attended", day(30), day(4), day(31, 5), back=3),
        slot(5, 3, "no_show", day(20), day(1), day(21, 5)),  # missed, and booked again after it was due
        slot(6, 3, "attended", day(30), day(20, 12), day(31, 5)),
        slot(7, 4, "flagged_dq", day(20), day(1), day(5, 5)),  # two visits moved, one new slot
        slot(8, 4, "flagged_dq", day(21), day(1), day(5, 5), doctor=2),
        slot(9, 4, "attended", day(30), day(4), day(31, 5), doctor=2),
        slot(10, 9, "no_show", day(20), day(1), day(5, 5)),  # the record of walk-ins
        slot(11, 9, "attended", day(30), day(4), day(31, 5)),
        slot(12, None, "no_show", day(20), None, day(5, 5)),
    ]
    slots, walk_ins = spark.createDataFrame(rows, SLOTS), spark.createDataFrame([(9,)], "patient_id long")
    got = {r[0]: tuple(r)[1:] for r in relink_moves(slots, walk_ins).collect()}
    assert got == {1: (None, 2), 3: (4, 4), 5: (None, None), 7: (None, None), 8: (None, 9)}
    assert relink_moves(slots.limit(0), walk_ins).collect() == []


def test_proposals_agree_with_links_and_leave_missed_visits_alone(spark, sf001):
    moves = jobs.relink_moves(spark, sf001).join(
        jobs.stage_appointments(spark, sf001).selectExpr(
            "appointment_id", "canonical_status = 'no_show' AND rescheduled_to_id IS NULL AS missed"
        ).distinct(), "appointment_id",
    )
    linked = moves.filter("linked_target_id IS NOT NULL")
    missed = moves.filter("missed")
    assert linked.filter("proposed_target_id = linked_target_id").count() >= 0.95 * linked.count() > 0
    assert missed.filter("proposed_target_id IS NOT NULL").count() <= 0.02 * missed.count()


def test_gamma_and_beta_functions():
    x = np.array([1e-6, 0.3, 1.0, 7.5, 1e4])
    value, first, second = log_gamma(x)
    assert value == pytest.approx([lgamma(v) for v in x], rel=1e-12, abs=1e-12)
    assert first[2] == pytest.approx(-0.5772156649015329) and second[2] == pytest.approx(np.pi**2 / 6)
    a, b = np.array([1.0, 2.0, 0.5, 300.0]), np.array([1.0, 1.0, 0.5, 700.0])
    points = beta_point(0.025, a, b)
    assert points[:3] == pytest.approx([0.025, 0.025**0.5, np.sin(np.pi * 0.0125) ** 2], rel=1e-9)
    assert beta_share(points, a, b) == pytest.approx([0.025] * 4, rel=1e-8)


def visits(spark, members):
    """Visits of providers with the given numbers of visits and misses; every patient has one."""
    rows = [
        (1000 * m + v, 1000 * m + v, m, "no_show" if v < misses else "attended", None)
        for m, (count, misses) in enumerate(members) for v in range(count)
    ]
    schema = "appointment_id long, patient_id long, doctor_id long, canonical_status string, rescheduled_to_id long"
    return spark.createDataFrame(rows + rows[:5], schema)


def test_steady_rates_have_the_greatest_likelihood(spark):
    members = [(10, 1), (40, 20), (3, 0), (25, 2), (60, 9), (8, 6), (1, 1), (30, 3)]
    got = {r.member_id: r for r in steady_rates(visits(spark, members)).filter("grain = 'provider'").collect()}
    assert {m: (r.visits, r.misses) for m, r in got.items()} == dict(enumerate(members))

    def likelihood(a, b):
        def whole(p, q):
            return lgamma(p) + lgamma(q) - lgamma(p + q)
        return sum(whole(a + k, b + n - k) - whole(a, b) for n, k in members)

    # Two members' rates give a and b back.
    (n, k), (m, j), r, s = members[0], members[1], got[0].steady_rate, got[1].steady_rate
    total = (k - j - r * n + s * m) / (r - s)
    a = r * (total + n) - k
    best = likelihood(a, total - a)
    for scale in (0.999, 1.001):
        assert best > likelihood(a * scale, total - a) and best > likelihood(a, (total - a) * scale)
    grid = [likelihood(exp(u), exp(v)) for u in np.linspace(-5, 8, 60) for v in np.linspace(-5, 8, 60)]
    assert best >= max(grid)
    assert all(r.low_rate < r.steady_rate < r.high_rate for r in got.values())


@pytest.mark.parametrize("members", [[(10, 2)] * 6, [(5, 0), (9, 0)], [(1, 1), (1, 0), (1, 0)]])
def test_members_that_do_not_differ_share_one_rate(spark, members):
    rates = steady_rates(visits(spark, members)).collect()
    expected = sum(k for _, k in members) / sum(n for n, _ in members)
    assert rates and all(v == pytest.approx(expected) for r in rates for v in (r.steady_rate, r.low_rate, r.high_rate))


def test_no_visits_have_no_rates(spark):
    assert steady_rates(visits(spark, [(1, 1)]).limit(0)).collect() == []

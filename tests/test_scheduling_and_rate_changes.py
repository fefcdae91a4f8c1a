"""Backfilled chairs, changes of rates and shared patients against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from attendlens.operators.backfill import backfill_assignments
from attendlens.operators.rate_changes import cheapest_spans, rate_change_points, rate_shift_shares
from attendlens.plans import jobs
from attendlens.plans.expected_sql import statement
from tests.compare import duckdb_rows

SLOTS = (
    "appointment_id long, patient_id long, doctor_id long, appointment_type string, scheduled_for timestamp_ntz, "
    "booked_at timestamp_ntz, loaded_at timestamp_ntz, raw_status string, canonical_status string, rescheduled_to_id long"
)


def seated_by_hand(slots, walk_ins=()):
    """Visits choose one after the other. Rows are in the order of ``SLOTS``."""
    chairs = [s for s in slots if s[7] in ("cancelled", "rescheduled") and s[4] and s[6] < s[4]]
    waiting = [s for s in slots if s[5] and s[4] and s[1] not in walk_ins and (s[8] == "attended" or (s[8] == "no_show" and s[9] is None))]
    taker = {}
    by_place = {}
    for chair in sorted(chairs, key=lambda c: (c[4], c[0])):
        by_place.setdefault(chair[2:4], []).append(chair)
    for visit in sorted(waiting, key=lambda v: (v[5], v[0])):
        if None in visit[1:4]:
            continue
        for chair in by_place.get(visit[2:4], ()):
            if chair[0] not in taker and chair[1] not in (None, visit[1]) and visit[5] <= chair[6] and chair[4] < visit[4]:
                taker[chair[0]] = visit
                break
    return {
        c[0]: (taker[c[0]][0], taker[c[0]][1], (taker[c[0]][4] - c[4]) / dt.timedelta(days=1)) if c[0] in taker else (None, None, None)
        for c in chairs
    }


def found(df):
    return {r.chair_id: (r.visit_id, r.patient_id, r.days_earlier) for r in df.collect()}


def same_seats(got, expected):
    return got.keys() == expected.keys() and all(got[c] == pytest.approx(expected[c]) for c in got)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_backfill_equals_choosing_in_turn(spark, request, tables):
    root = request.getfixturevalue(tables)
    sql = f"""WITH l AS ({statement('latest_slots')}), d AS ({statement('duplicate_slots')})
        SELECT appointment_id, patient_id, doctor_id, appointment_type, scheduled_for, booked_at, loaded_at, raw_status,
            canonical_status, rescheduled_to_id
        FROM l WHERE appointment_id NOT IN (SELECT appointment_id FROM d WHERE NOT is_keeper)"""
    walk_ins = {r[0] for r in duckdb_rows(root, """SELECT patient_id FROM patients
        WHERE upper(sex) = 'U' AND birth_year IS NULL AND home_location IS NULL""")[1]}
    expected = seated_by_hand(duckdb_rows(root, sql)[1], walk_ins)
    got = found(jobs.backfill_assignments(spark, root))
    assert same_seats(got, expected)
    assert any(v for v, _, _ in got.values())


def test_refused_visits_move_on_over_months(spark):
    draw, start = random.Random(11), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        at = start + dt.timedelta(days=draw.randrange(150), hours=draw.randrange(9))
        booked = at - dt.timedelta(days=draw.randrange(120), hours=1)
        loaded = booked + (at - booked) * draw.random()
        status = draw.choice(["cancelled", "attended", "attended"])
        rows.append((i, draw.randrange(40), 1, "visit", at, booked, loaded, status, "attended" if status == "attended" else "x", None))
    slots, nobody = spark.createDataFrame(rows, SLOTS), spark.createDataFrame([], "patient_id long")
    assert same_seats(found(backfill_assignments(slots, nobody)), seated_by_hand(rows))
    assert found(backfill_assignments(slots.limit(0), nobody)) == {}


def test_slots_are_computed_once_for_chairs_and_visits(spark):
    at = dt.datetime(2024, 3, 1)
    rows = [
        (i, i, 1, "visit", at + dt.timedelta(days=i + 1), at, at, status, status, None)
        for i, status in enumerate(["cancelled", "attended", "attended"])
    ]
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    slots = spark.createDataFrame(rows, SLOTS).mapInPandas(counted, SLOTS)
    assert found(backfill_assignments(slots, spark.createDataFrame([], "patient_id long"))) == {0: (1, 1, 1.0)}
    assert computed.value == len(rows)


def spans_by_hand(counts, penalty):
    """The cheapest of all ways to cut."""
    def cost(part):
        n = part.sum(axis=0)
        return -sum(x * np.log(x / n.sum()) for x in n if x)

    ways = [[0, *cuts] for k in range(len(counts)) for cuts in combinations(range(1, len(counts)), k)]
    return min(ways, key=lambda w: (
        round(sum(cost(counts[a:b]) for a, b in zip(w, [*w[1:], len(counts)])) + penalty * (len(w) - 1), 7), len(w), w
    ))


def test_cheapest_spans_of_all():
    draw = np.random.default_rng(2)
    for _ in range(60):
        counts = draw.integers(0, 6, (draw.integers(1, 9), 3)).astype(float)
        counts[:, 0] += 1
        penalty = float(draw.choice([0.0, 0.5, 3.0]))
        assert cheapest_spans(counts, penalty) == spans_by_hand(counts, penalty)


def test_a_new_way_of_keying_is_found(spark):
    monday = dt.datetime(2024, 1, 1)
    rows = []
    for week in range(20):
        # From week 12 on, this made-up clinic keys misses in another way.
        missed = "missed" if week >= 12 else None
        for i in range(30):
            status = missed if i < 10 else "attended"
            rows.append((" Elm ", monday + dt.timedelta(weeks=week, hours=i), status, "no_show" if status == "missed" else "x"))
    rows += [(None, monday, "a", "x"), ("elm", None, "a", "x")]
    slots = spark.createDataFrame(rows, "location string, scheduled_for timestamp_ntz, status string, canonical_status string")
    spans = sorted(tuple(r) for r in rate_change_points(slots).collect())
    weeks = [monday + dt.timedelta(weeks=w) for w in (0, 11, 12, 19)]
    assert spans == [("elm", weeks[0], weeks[1], 360, 0.0), ("elm", weeks[2], weeks[3], 240, pytest.approx(100 / 3))]
    assert len(rate_change_points(slots, penalty=1e9).collect()) == 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_spans_cover_every_slot_once(spark, request, tables):
    root = request.getfixturevalue(tables)
    spans = jobs.rate_change_points(spark, root, penalty=2.0).collect()
    rows = duckdb_rows(root, """SELECT lower(trim(location, ' ')), date_trunc('week', scheduled_for) FROM appointments
        WHERE location IS NOT NULL AND scheduled_for IS NOT NULL""")[1]
    for clinic in {r[0] for r in rows}:
        own = sorted((s for s in spans if s.clinic == clinic), key=lambda s: s.first_week)
        assert sum(s.slots for s in own) == sum(r[0] == clinic for r in rows)
        assert all(a.last_week < b.first_week for a, b in zip(own, own[1:]))


def test_shift_shares_without_visits_are_null(spark, sf0001):
    fact = jobs.StagedFeeds(spark, sf0001).fact
    year = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    never = dt.datetime(1990, 1, 1), dt.datetime(1991, 1, 1)
    for periods in ((year, never), (never, year), (never, never)):
        rows = rate_shift_shares(fact, *periods).collect()
        assert len(rows) == 6 and all(r.points is None for r in rows)


def test_shared_patients_within_their_bound(spark, sf001):
    first, last = dt.datetime(2023, 5, 1), dt.datetime(2024, 2, 1)
    rows = duckdb_rows(sf001, f"""SELECT DISTINCT lower(trim(location, ' ')), patient_id FROM ({statement('stage_appointments')})
        WHERE canonical_status = 'attended' AND location IS NOT NULL AND patient_id IS NOT NULL
            AND scheduled_for >= '2023-05-01' AND scheduled_for < '2024-03-01'""")[1]
    seen = {}
    for clinic, patient in rows:
        seen.setdefault(clinic, set()).add(patient)
    got = jobs.shared_patients(spark, sf001, first, last).collect()
    assert {(r.clinic_a, r.clinic_b) for r in got} == set(combinations(sorted(seen), 2))
    for r in got:
        a, b = seen[r.clinic_a], seen[r.clinic_b]
        for value, exact in ((r.patients_a, a), (r.patients_b, b), (r.shared_patients, a & b)):
            assert abs(value - len(exact)) <= 0.05 * len(a | b)

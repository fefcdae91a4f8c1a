"""Groups with the most no-shows beyond the average, against all groups formed one by one."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from attendlens.operators import subgroups
from attendlens.operators.subgroups import ATTRIBUTES, no_show_subgroups
from attendlens.plans import jobs

FACT = (
    "location string, specialty string, appointment_type string, age_band string, sex string, insurance_plan string, "
    "day_of_week int, hour_of_day int, is_intended_visit boolean, is_true_no_show boolean"
)


def by_hand(rows, top_k):
    visits, missed = Counter(), Counter()
    rows = [((r[0] and r[0].strip(" ").lower(), *r[1:8]), r[9]) for r in rows if r[8]]
    for values, miss in rows:
        given = [(i, v) for i, v in enumerate(values) if v is not None]
        for size in range(1, len(given) + 1):
            for group in combinations(given, size):
                visits[group] += 1
                missed[group] += miss
    share = Fraction(sum(miss for _, miss in rows), max(len(rows), 1))
    excess = {g: missed[g] - n * share for g, n in visits.items()}
    listed = []
    for group in sorted((g for g in excess if excess[g] > 0), key=lambda g: -excess[g]):
        if len(listed) >= top_k and excess[group] < excess[listed[top_k - 1]]:
            break
        if all(excess[part] < excess[group] for size in range(1, len(group)) for part in combinations(group, size)):
            listed.append(group)

    def order(group):
        given = dict(group)
        return -excess[group], len(group), [(i not in given, given.get(i, 0)) for i in range(8)]

    return [
        (*[dict(g).get(i) for i in range(8)], visits[g], missed[g], pytest.approx(float(excess[g])))
        for g in sorted(listed, key=order)[:top_k]
    ]


@pytest.mark.parametrize("top_k", [3, 20, 500])
def test_groups_equal_those_formed_one_by_one(spark, top_k):
    draw = random.Random(5)
    rows = []
    for _ in range(300):
        row = [draw.choice(v) for v in (
            ["North", " north", "South", None], ["skin", "heart"], ["visit"], ["18-34", "65+", None], ["F", "M"], ["a=b", "c"],
            [1, 2, 3], [9, 10],
        )]
        risk = 0.6 if row[1] == "skin" and row[6] == 2 else 0.2
        rows.append((*row, draw.random() < 0.9, draw.random() < risk))
    got = no_show_subgroups(spark.createDataFrame(rows, FACT), top_k).collect()
    assert [tuple(r) for r in got] == by_hand(rows, top_k)


def test_groups_of_the_fact(spark, odd):
    columns = ["location", *list(ATTRIBUTES)[1:], "is_intended_visit", "is_true_no_show"]
    rows = [tuple(r) for r in jobs.fact_appointments(spark, odd).select(*columns).collect()]
    got = [tuple(r) for r in jobs.no_show_subgroups(spark, odd).collect()]
    assert got == by_hand(rows, 20) and len(got) == 20


def test_nothing_beyond_the_average(spark):
    row = ("North", "skin", "visit", None, "F", None, 1, 9, True, True)
    assert no_show_subgroups(spark.createDataFrame([row], FACT)).collect() == []
    assert no_show_subgroups(spark.createDataFrame([], FACT)).collect() == []


def test_alike_visits_are_counted_before_groups_are_formed(spark, monkeypatch):
    formed = []
    monkeypatch.setattr(subgroups, "_all_groups", lambda rows, form=subgroups._all_groups: formed.append(rows.count()) or form(rows))
    visits = [("North", "skin", "visit", None, "F", None, 1, 9, True, i % 2 == 0) for i in range(40)]
    visits += [("South", "skin", "visit", None, "F", None, 1, 9, True, False) for _ in range(40)]
    got = no_show_subgroups(spark.createDataFrame(visits, FACT)).collect()
    assert formed == [2]
    assert [(r.clinic, r.intended_visits, r.true_no_shows, r.excess) for r in got] == [("north", 40, 20, 10.0)]

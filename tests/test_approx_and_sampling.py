"""Approximate aggregates against exact DuckDB answers, and the audit sample."""

from __future__ import annotations

from collections import Counter

from attendlens.plans import jobs, expected_sql
from tests.compare import duckdb_rows


def test_distinct_patients_within_five_percent(spark, sf001):
    got = {(r.location, r.month): r.distinct_patients for r in jobs.approx_distinct_patients_by_month(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        "SELECT location, date_trunc('month', scheduled_for), count(DISTINCT patient_id) FROM appointments "
        "WHERE patient_id IS NOT NULL GROUP BY ALL",
    )
    assert len(got) == len(exact)
    for location, month, n in exact:
        estimate = got[(location, month)]
        assert abs(estimate - n) <= 0.05 * n, (location, month, estimate, n)


def test_lead_time_quantiles_rank_within_one_percent(spark, sf001):
    got = {(r.location, r.appointment_type): r for r in jobs.approx_lead_time_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(
        sf001,
        "SELECT location, lower(appointment_type), epoch_us(scheduled_for - booked_at) / 3600000000.0 "
        "FROM appointments WHERE booked_at IS NOT NULL AND scheduled_for IS NOT NULL",
    )
    groups: dict = {}
    for location, kind, lead in rows:
        groups.setdefault((location, kind), []).append(lead)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.rows == n
        for q, estimate in ((0.5, row.p50_lead_hours), (0.9, row.p90_lead_hours)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - estimate) < 1e-9]
            assert ranks, (key, q, estimate)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n), (key, q)


def test_top_no_show_patients_exact_counts(spark, sf001):
    got = jobs.approx_top_no_show_patients(spark, sf001).collect()
    sql = (
        "SELECT patient_id, count(*) FROM (" + expected_sql.statement("fact_appointments") + ") f "
        "WHERE is_true_no_show AND patient_id IS NOT NULL GROUP BY 1"
    )
    _, exact = duckdb_rows(sf001, sql)
    counts = dict(exact)
    ordered = sorted(counts.values(), reverse=True)
    threshold = ordered[min(99, len(ordered) - 1)]
    total = sum(counts.values())
    assert len(got) == min(100, len(counts))
    for r in got:
        assert abs(r.true_no_show_count - counts[r.patient_id]) <= 0.01 * total
    returned = {r.patient_id for r in got}
    for pid, n in counts.items():
        if n > threshold + 0.01 * total:
            assert pid in returned


def test_audit_sample_is_stratified_and_repeatable(spark, sf001):
    queue = jobs.review_queue(spark, sf001).select("appointment_id", "location", "dq_reason").collect()
    sizes = Counter((r.location, r.dq_reason) for r in queue)
    first = jobs.review_audit_sample(spark, sf001, k=5, seed=11).collect()
    second = jobs.review_audit_sample(spark, sf001, k=5, seed=11).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    drawn = Counter((r.location, r.dq_reason) for r in first)
    for stratum, size in sizes.items():
        assert drawn[stratum] == min(5, size)
    queued = Counter(tuple(r) for r in queue)
    for row, n in Counter(tuple(r) for r in first).items():
        assert queued[row] >= n

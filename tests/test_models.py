"""Learned models meet their quality bars on held-out data (sf0.01 tables)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from attendlens.operators.models import _dealt_for_training
from attendlens.plans import jobs


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return float((ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return jobs.fact_appointments(spark, sf001)


def test_no_show_risk_discriminates_and_is_calibrated(spark, sf001, fact):
    scored = jobs.no_show_risk_model(spark, sf001).toPandas()
    truth = (
        fact.filter("is_intended_visit AND scheduled_for >= '2024-12-01' AND scheduled_for < '2025-01-01'")
        .select("appointment_id", "is_true_no_show")
        .toPandas()
    )
    assert len(scored) == len(truth)
    assert scored.no_show_probability.between(0, 1).all()
    merged = scored.drop_duplicates("appointment_id").merge(truth.drop_duplicates("appointment_id"), on="appointment_id")
    labels = merged.is_true_no_show.astype(int).to_numpy()
    probs = merged.no_show_probability.to_numpy()
    assert _auc(labels, probs) >= 0.62
    assert abs(probs.mean() - labels.mean()) <= 0.03


def test_review_suggestions_agree_with_reviewers(spark, sf001):
    suggestions = jobs.review_outcome_model(spark, sf001)
    decisions = jobs.confirmed_reviews(spark, sf001).select("appointment_id", "confirmed_status").distinct()
    rows = suggestions.join(decisions, "appointment_id").toPandas()
    assert len(rows) > 0
    assert rows.suggested_status.isin(
        ["attended", "no_show", "rescheduled", "cancelled_patient", "cancelled_clinic"]
    ).all()
    assert rows.confidence.between(0, 1).all()
    assert (rows.suggested_status == rows.confirmed_status).mean() >= 0.70


def test_engagement_forecast_ranks_next_quarter(spark, sf001):
    rows = jobs.engagement_risk_scoring(spark, sf001).toPandas()
    assert rows.patient_id.is_unique
    assert (rows.forecast_no_shows >= 0).all()
    labels = (rows.actual_no_shows > 0).astype(int).to_numpy()
    assert _auc(labels, rows.forecast_no_shows.to_numpy()) >= 0.6
    assert abs(rows.forecast_no_shows.sum() - rows.actual_no_shows.sum()) <= 0.25 * rows.actual_no_shows.sum()


def test_training_parts_hold_a_bounded_number_of_slots(spark):
    dealt = _dealt_for_training(spark.range(0, 5000, 1, 1), per_task=100)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 120

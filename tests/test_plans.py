"""Physical plan properties: no Python UDFs, no Cartesian products, pushed-down
filters, pruned scans, and skew splitting on the hot patient key."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from attendlens.operators.facts import appointment_facts
from attendlens.plans import jobs

# Jobs whose plans join one-row aggregates (counts compared with counts).
ONE_ROW_CROSS_JOINS = {
    "check_queue_ties_out",
    "check_ledger_not_shrunk",
    "check_queue_growth",
    "check_population_ties_out",
}

PLAN_JOBS = [
    "fact_appointments",
    "no_show_by_month",
    "patient_engagement",
    "reconciliation_bridge",
    "additive_bridge",
    "review_queue",
    "confirmed_reviews",
    "ledger_append",
    "apply_confirmations",
    "open_queue",
    "reviewer_workload",
    "link_integrity",
    "duplicate_slots",
    "patient_roster_dedup",
    "late_claim_postings",
    "orphan_billing",
    "clinic_rate_trend",
    "late_arrival_restatement",
    "approx_distinct_patients_by_month",
    "approx_lead_time_quantiles",
    "approx_top_no_show_patients",
    "review_audit_sample",
    *sorted(ONE_ROW_CROSS_JOINS),
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_stays_in_the_jvm(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert marker not in text, (name, marker)
    if name not in ONE_ROW_CROSS_JOINS:
        assert "BroadcastNestedLoopJoin" not in text, name


def test_load_cut_off_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.late_arrival_restatement(spark, sf001, dt.datetime(2024, 6, 1)))
    assert "LessThanOrEqual(loaded_at," in text


def test_scans_read_only_the_needed_columns(spark, sf001):
    text = plan_text(jobs.surrogate_keys(spark, sf001))
    assert "ReadSchema: struct<appointment_id:bigint>" in text
    monthly = plan_text(jobs.cancel_reason_null_rate(spark, sf001))
    assert "checked_in_at" not in monthly and "billed_amount" not in monthly


def test_hot_patient_partition_is_split(spark):
    # Made-up slots: half of them belong to one placeholder patient. Slot ids
    # are hashed so the slim (slot, patient) keys that meet the patients do not
    # compress away, as they would not on real data.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        slots = spark.range(300000).select(
            F.xxhash64("id").alias("appointment_id"),
            F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id")).alias("patient_id"),
            (F.col("id") % 80).alias("doctor_id"),
            F.lit(dt.datetime(2024, 3, 1, 9)).cast("timestamp_ntz").alias("scheduled_for"),
            F.sha2(F.col("id").cast("string"), 256).alias("payload"),
        )
        patients = spark.range(300000).select(
            F.col("id").alias("patient_id"),
            (F.lit(1950) + F.col("id") % 60).cast("int").alias("birth_year"),
            F.lit("F").alias("sex"),
            F.lit("plan").alias("insurance_plan"),
            F.lit("north").alias("home_location"),
            F.lit("35_49").alias("age_band"),
        )
        doctors = spark.range(80).select(
            F.col("id").alias("doctor_id"),
            F.lit("Dr").alias("provider_name"),
            F.lit("cardiology").alias("specialty"),
            F.lit("north").alias("primary_location"),
            F.lit(True).alias("is_active"),
            F.lit(False).alias("is_inactive_with_history"),
        )
        facts = appointment_facts(slots, patients, doctors)
        rows = facts.collect()
        assert len(rows) == 300000
        text = plan_text(facts)
        assert "skew=true" in text
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name, most", [("reschedule_chains", 2), ("apply_confirmations", 4), ("link_integrity", 2), ("confirmed_reviews", 4)])
def test_slots_are_scanned_few_times(spark, sf001, name, most):
    scans = [line for line in plan_text(getattr(jobs, name)(spark, sf001)).splitlines() if line.startswith("Location:")]
    assert 0 < sum("appointments.parquet" in line for line in scans) <= most

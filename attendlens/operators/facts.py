"""Billing roll-up and the slot-grain appointment fact.

The fact is one wide row per staged slot. Its joins are all left joins keyed
on ids. The wide slot rows are shuffled once, by ``appointment_id``, and the
chain, billing and patient-attribute joins all reuse that partitioning:
patient attributes are looked up with slim (slot id, patient id) keys (a
shuffle on ``patient_id`` where adaptive execution splits the walk-in
placeholder's hot partition) and come back keyed by slot id. The provider
roster is broadcast where Spark finds it small enough. Repeated keys multiply rows, as in
the published definition, so the population checks can see fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions import rules as R
from attendlens.functions.sql import month_start

FACT_COLUMNS = [
    "appointment_id",
    "patient_id",
    "doctor_id",
    "location",
    "appointment_type",
    "scheduled_for",
    "booked_at",
    "checked_in_at",
    "checkout_at",
    "cancel_reason",
    "rescheduled_to_id",
    "rescheduled_from_id",
    "target_appointment_id",
    "appointment_month",
    "day_of_week",
    "hour_of_day",
    "raw_status",
    "canonical_status",
    "final_status",
    "is_true_no_show",
    "is_intended_visit",
    "is_confirmed_reschedule_origin",
    "is_reschedule_target",
    "is_chain_validated",
    "is_broken_chain",
    "has_office_visit_charge",
    "has_no_show_fee",
    "has_late_cancel_fee",
    "total_billed",
    "billing_line_count",
    "birth_year",
    "sex",
    "insurance_plan",
    "home_location",
    "age_band",
    "provider_name",
    "specialty",
    "primary_location",
    "is_active_provider",
    "appointment_sk",
]

SURROGATE_KEY = "md5(CAST(appointment_id AS STRING))"


def billing_signals(billing: DataFrame) -> DataFrame:
    """One row per billed appointment id (NULL included): any-line flags, sums, line count.

    Every aggregate is algebraic, so each task pre-aggregates its lines and the
    shuffle carries one partial row per appointment per task.
    """
    return billing.groupBy("appointment_id").agg(
        F.expr("bool_or(is_office_visit) AS has_office_visit_charge"),
        F.expr("bool_or(is_no_show_fee) AS has_no_show_fee"),
        F.expr("bool_or(is_late_cancel_fee) AS has_late_cancel_fee"),
        F.expr("sum(billed_amount) AS total_billed"),
        F.expr("sum(insurance_covered) AS total_insurance_covered"),
        F.expr("sum(patient_responsibility) AS total_patient_responsibility"),
        F.expr("bool_or(is_cross_month_posting) AS has_cross_month_posting"),
        F.expr("count(1) AS billing_line_count"),
    )


def appointment_status(appts: DataFrame, signals: DataFrame, chains: DataFrame) -> DataFrame:
    """Attach chain and billing context and derive the final status and rate flags."""
    chain_part = chains.select(
        "appointment_id",
        "target_appointment_id",
        "target_scheduled_for",
        "target_status",
        "is_chain_validated",
        "is_broken_chain",
        "chain_role",
    )
    joined = appts.join(chain_part, "appointment_id", "left").join(signals, "appointment_id", "left")
    return joined.selectExpr(
        *[f"`{c}`" for c in appts.columns],
        "target_appointment_id",
        "target_scheduled_for",
        "target_status",
        "is_chain_validated",
        "is_broken_chain",
        "chain_role",
        *[f"{expr} AS {name}" for name, expr in R.billing_defaults().items()],
        f"{R.final_status()} AS final_status",
        f"{R.true_no_show()} AS is_true_no_show",
        f"{R.intended_visit()} AS is_intended_visit",
    )


def patient_attributes(slot_keys: DataFrame, patients: DataFrame) -> DataFrame:
    """Patient attributes per (slot id, patient id), one row per matching patient record.

    Only the slim keys travel to the patients (a shuffle on ``patient_id``,
    where adaptive execution splits the walk-in placeholder's hot partition);
    the attributes then return keyed by slot id.
    """
    keys = slot_keys.select("appointment_id", "patient_id").filter("patient_id IS NOT NULL").distinct()
    patient_part = patients.select(
        "patient_id", "birth_year", "sex", "insurance_plan", "home_location", "age_band"
    )
    return keys.join(patient_part, "patient_id").withColumnsRenamed(
        {"appointment_id": "_p_slot", "patient_id": "_p_patient"}
    )


def appointment_facts(
    status: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    slot_keys: DataFrame | None = None,
) -> DataFrame:
    """Add patient, provider and calendar attributes to each slot (the wide fact).

    Patient attributes join on the slot id, which the wide rows are already
    partitioned by (the chain and billing joins), with the patient match as a
    residual condition: so the wide rows are not shuffled again by patient,
    and a slot still meets every registration record of its patient.
    ``slot_keys`` (slot id, patient id) defaults to the status rows' own keys.
    """
    attrs = patient_attributes(slot_keys if slot_keys is not None else status, patients)
    doctor_part = doctors.selectExpr(
        "doctor_id",
        "provider_name",
        "specialty",
        "primary_location",
        "is_active AS is_active_provider",
        "is_inactive_with_history",
    )
    with_patients = status.join(
        attrs,
        (status.appointment_id == attrs._p_slot) & F.coalesce(status.patient_id == attrs._p_patient, F.lit(False)),
        "left",
    ).drop("_p_slot", "_p_patient")
    with_doctors = with_patients.join(doctor_part, "doctor_id", "left")
    return with_doctors.selectExpr(
        "*",
        f"{month_start('scheduled_for')} AS appointment_month",
        "CAST(dayofweek(scheduled_for) - 1 AS INT) AS day_of_week",
        "CAST(hour(scheduled_for) AS INT) AS hour_of_day",
        f"{SURROGATE_KEY} AS appointment_sk",
    )


def fact_appointments(facts: DataFrame) -> DataFrame:
    """The published slot-grain fact: a fixed column list with a hashed key."""
    return facts.select(*FACT_COLUMNS)


def build_facts(
    appts: DataFrame,
    billing: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    targets_from: DataFrame | None = None,
) -> DataFrame:
    """Compose staged feeds into the wide fact (chains, billing, dimensions).

    ``targets_from`` supplies reschedule targets when ``appts`` holds only
    the slots being refreshed.
    """
    from attendlens.operators.links import reschedule_chains

    chains = reschedule_chains(appts, targets_from)
    status = appointment_status(appts, billing_signals(billing), chains)
    return appointment_facts(status, patients, doctors, appts)

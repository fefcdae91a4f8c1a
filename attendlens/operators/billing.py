"""Revenue-cycle views: posting lag, orphan lines and billing/status conflicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions.expressions import clean_lower, count_where, month_start


def late_claim_postings(billing: DataFrame) -> DataFrame:
    """Lines and billed amounts by service month against posting month."""
    return billing.groupBy(
        month_start("service_at").alias("service_month"),
        month_start("posted_at").alias("posting_month"),
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("billed_amount").alias("billed_total"),
        count_where(F.col("is_cross_month_posting")).alias("cross_month_lines"),
    )


def orphan_billing(billing: DataFrame, appts: DataFrame) -> DataFrame:
    """Billed lines whose slot the scheduling feed never sent, per service month."""
    known = appts.select("appointment_id").distinct()
    orphans = billing.join(known, "appointment_id", "left_anti")
    return orphans.groupBy(month_start("service_at").alias("service_month")).agg(
        F.count(F.lit(1)).alias("orphan_lines"),
        count_where(F.col("appointment_id").isNull()).alias("null_id_lines"),
        F.sum("billed_amount").alias("billed_total"),
    )


def billing_status_conflicts(fact: DataFrame) -> DataFrame:
    """Fact rows whose billing contradicts the final status; first match names the conflict."""
    status = F.col("final_status")
    office = F.col("has_office_visit_charge")
    no_show_fee = F.col("has_no_show_fee")
    late_fee = F.col("has_late_cancel_fee")
    conflict = (
        F.when((status == "no_show") & office, "office_visit_on_no_show")
        .when((status == "attended") & no_show_fee, "no_show_fee_on_attended")
        .when((status == "attended") & late_fee, "late_fee_on_attended")
        .when((status == "rescheduled") & (office | no_show_fee | late_fee), "charge_on_rescheduled")
        .when(status.startswith("cancelled") & office, "office_visit_on_cancelled")
    )
    return (
        fact.select("appointment_id", "location", "final_status", "total_billed", conflict.alias("conflict"))
        .filter(F.col("conflict").isNotNull())
    )


def usual_charges(appts: DataFrame, billing: DataFrame) -> DataFrame:
    """``expected_amount``: the mean office-visit charge of attended slots per type (``billed_type``)."""
    office_visits = billing.distinct().filter(clean_lower("line_type") == "office_visit").select(
        "appointment_id", "billed_amount"
    )
    attended = appts.filter("canonical_status = 'attended'").select("appointment_id", "appointment_type").distinct()
    return (
        office_visits.join(attended, "appointment_id")
        .groupBy(F.col("appointment_type").alias("billed_type"))
        .agg(F.expr("CAST(sum(billed_amount) AS DOUBLE) / count(billed_amount) AS expected_amount"))
    )


def missing_charges(
    appts: DataFrame, billing: DataFrame, as_of: dt.datetime, min_age_days: int = 90
) -> DataFrame:
    """Attended visits without an office-visit charge ``min_age_days`` later, with the usual amount.

    ``appts`` are staged slots, ``billing`` the feed's own lines. A charge on
    any submission of the same visit will do. The expected amount is the mean
    office-visit charge of attended slots of that type.
    """
    details = ["patient_id", "doctor_id", "location", "appointment_type", "scheduled_for"]
    office_visits = billing.distinct().filter(clean_lower("line_type") == "office_visit").select(
        "appointment_id", "billed_amount"
    )
    charged = (
        appts.select("appointment_id", *details)
        .join(office_visits, "appointment_id", "left_semi")
        .select(*[F.col(c).alias(f"charged_{c}") for c in details])
        .distinct()
    )
    attended = appts.filter("canonical_status = 'attended'")
    cutoff = F.lit(as_of - dt.timedelta(days=min_age_days)).cast("timestamp_ntz")
    unbilled = (
        attended.filter(F.col("scheduled_for") <= cutoff)
        .select("appointment_id", *details)
        .distinct()
        .join(charged, [F.col(c).eqNullSafe(F.col(f"charged_{c}")) for c in details], "left_anti")
    )
    amounts = usual_charges(appts, billing)
    return unbilled.join(amounts, F.col("appointment_type").eqNullSafe(F.col("billed_type")), "left").drop("billed_type")


def missed_visit_cost(slots: DataFrame, places: DataFrame, billing: DataFrame, charges: DataFrame) -> DataFrame:
    """What missed visits cost per clinic and month: idle hours and lost charges, less the fees charged.

    ``slots`` are staged slots, one row per visit; ``charges`` is ``usual_charges``. Places and
    fees are added up per slot before they meet the visits.
    """
    idle = places.distinct().groupBy("appointment_id").agg(F.sum("length_minutes").alias("minutes"))
    fees = billing.distinct().filter(clean_lower("line_type") == "no_show_fee").groupBy("appointment_id").agg(
        F.sum("billed_amount").alias("fees")
    )
    costs = (
        slots.filter("canonical_status = 'no_show' AND rescheduled_to_id IS NULL")
        .join(idle, "appointment_id", "left")
        .join(fees, "appointment_id", "left")
        .join(charges, F.col("appointment_type").eqNullSafe(F.col("billed_type")), "left")
        .groupBy(clean_lower("location").alias("clinic"), month_start("scheduled_for").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("missed_visits"),
            F.expr("coalesce(sum(minutes), 0) / 60D AS idle_hours"),
            F.expr("coalesce(sum(expected_amount), 0D) AS expected_charges"),
            F.expr("CAST(coalesce(sum(fees), 0) AS DECIMAL(28, 2)) AS fees_charged"),
        )
    )
    return costs.withColumn("net_loss", F.expr("expected_charges - CAST(fees_charged AS DOUBLE)"))

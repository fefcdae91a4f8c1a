"""Rate marts over the appointment fact.

Each mart is one aggregation with conditional counts; Spark computes all the
counts of a mart in one pass with a partial (map-side) and a final hash
aggregate, so a hot group such as the walk-in placeholder patient is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.functions import policy as P
from attendlens.functions import rules as R
from attendlens.functions import sql as S
from attendlens.functions.expressions import (
    basis_points,
    count_where,
    percent,
    ratio_pct,
    whole_days_between,
)


def _status_is(value: str) -> Column:
    return F.col("final_status") == F.lit(value)


def status_counts() -> list[Column]:
    """The eight status counts every rate mart carries."""
    return [
        F.expr("count(1) AS total_appointments"),
        F.expr(S.count_where("is_intended_visit", "intended_visits")),
        F.expr(S.count_where("final_status = 'attended'", "attended_count")),
        F.expr(S.count_where("is_true_no_show", "true_no_show_count")),
        F.expr(S.count_where("final_status = 'rescheduled'", "rescheduled_count")),
        F.expr(S.count_where("final_status = 'cancelled_patient'", "cancelled_patient_count")),
        F.expr(S.count_where("final_status = 'cancelled_clinic'", "cancelled_clinic_count")),
        F.expr(S.count_where("final_status = 'flagged_dq'", "flagged_dq_count")),
    ]


MONTH_KEYS = ["appointment_month", "location", "specialty", "appointment_type"]


def no_show_by_month(fact: DataFrame, ordered: bool = True) -> DataFrame:
    """Monthly counts and rates per location, specialty and appointment type.

    Rates of attendance and no-shows are over intended visits; reschedule and
    cancellation rates are over all slots. ``cancelled_unknown`` counts only
    in the total.
    """
    out = fact.groupBy(*MONTH_KEYS).agg(*status_counts()).selectExpr(
        "*",
        f"{S.pct('true_no_show_count', 'intended_visits')} AS true_no_show_rate_pct",
        f"{S.pct('attended_count', 'intended_visits')} AS attended_rate_pct",
        f"{S.pct('rescheduled_count', 'total_appointments')} AS reschedule_rate_pct",
        f"{S.pct('cancelled_patient_count + cancelled_clinic_count', 'total_appointments')} AS cancellation_rate_pct",
    )
    return in_report_order(out) if ordered else out


def in_report_order(by_month: DataFrame) -> DataFrame:
    """The monthly mart by month, then location. A table read from several files must be ordered again."""
    return by_month.orderBy(F.asc_nulls_last("appointment_month"), F.asc_nulls_last("location"))


PATIENT_KEYS = ["patient_id", "home_location", "insurance_plan", "age_band", "sex"]


def patient_engagement(
    fact: DataFrame,
    high: float = P.HIGH_RISK_RATIO,
    medium: float = P.MEDIUM_RISK_RATIO,
) -> DataFrame:
    """Per-patient counts, rates, first and last slot and a rule-based risk tier."""
    return (
        fact.groupBy(*PATIENT_KEYS)
        .agg(
            *status_counts(),
            F.expr("max(scheduled_for) AS last_appointment_date"),
            F.expr("min(scheduled_for) AS first_appointment_date"),
        )
        .selectExpr(
            *PATIENT_KEYS,
            "total_appointments",
            "intended_visits",
            "attended_count",
            "true_no_show_count",
            "rescheduled_count",
            "cancelled_patient_count",
            "cancelled_clinic_count",
            "flagged_dq_count",
            f"{S.pct('true_no_show_count', 'intended_visits')} AS no_show_rate_pct",
            f"{S.pct('attended_count', 'intended_visits')} AS attended_rate_pct",
            f"{S.pct('rescheduled_count', 'total_appointments')} AS reschedule_rate_pct",
            "last_appointment_date",
            "first_appointment_date",
            f"{R.risk_tier('true_no_show_count', 'intended_visits', high, medium)} AS engagement_risk",
        )
    )


def reconciliation_bridge(fact: DataFrame) -> DataFrame:
    """One row from the naive dashboard rate to the true rate, with the gap components.

    A global aggregate always yields one row, so an empty fact gives zero
    counts and NULL rates.
    """
    counts = fact.agg(
        F.expr("count(1) AS total_slots"),
        F.expr(S.count_where("is_intended_visit", "intended_visits")),
        F.expr(S.count_where("final_status = 'attended'", "attended_count")),
        F.expr(S.count_where("final_status = 'no_show'", "raw_no_show_count")),
        F.expr(S.count_where("is_true_no_show", "true_no_show_count")),
        F.expr(S.count_where("final_status = 'rescheduled'", "rescheduled_count")),
        F.expr(S.count_where("final_status = 'cancelled_patient'", "cancelled_patient_count")),
        F.expr(S.count_where("final_status = 'cancelled_clinic'", "cancelled_clinic_count")),
        F.expr(S.count_where("final_status = 'cancelled_unknown'", "cancelled_unknown_count")),
        F.expr(S.count_where("final_status = 'flagged_dq'", "flagged_dq_count")),
        F.expr(S.count_where("final_status = 'no_show' AND rescheduled_to_id IS NOT NULL", "misflagged_reschedule_count")),
        F.expr(S.count_where("final_status = 'no_show' AND cancel_reason IS NOT NULL", "misflagged_cancel_count")),
    )
    gap = (
        f"CAST(({S.basis_points('raw_no_show_count', 'total_slots')}) - "
        f"({S.basis_points('true_no_show_count', 'intended_visits')}) AS DOUBLE) / 100"
    )
    return counts.selectExpr(
        "*",
        f"{S.pct('raw_no_show_count', 'total_slots')} AS ops_dashboard_rate_pct",
        f"{S.pct('true_no_show_count', 'intended_visits')} AS true_no_show_rate_pct",
        f"{gap} AS gap_pct",
        f"{S.pct('misflagged_reschedule_count', 'total_slots')} AS gap_misflagged_reschedules_pct",
        f"{S.pct('misflagged_cancel_count', 'total_slots')} AS gap_misflagged_cancels_pct",
        f"{S.pct('flagged_dq_count', 'total_slots')} AS gap_flagged_dq_pct",
        f"{S.pct('true_no_show_count + flagged_dq_count', 'intended_visits + flagged_dq_count')} AS worst_case_rate_pct",
        f"{S.quote(P.POLICY_LABEL)} AS policy_applied",
    )


def additive_bridge(fact: DataFrame) -> DataFrame:
    """Four steps that sum exactly from the naive rate to the true no-show rate."""
    totals = fact.agg(
        F.count(F.lit(1)).alias("t"),
        count_where(F.col("is_intended_visit")).alias("i"),
        count_where(_status_is("no_show")).alias("r"),
        count_where(F.col("is_true_no_show")).alias("n"),
    )
    naive = ratio_pct("r", "t")
    not_true = F.when(F.col("t") != 0, -F.lit(100.0) * (F.col("r") - F.col("n")).cast("double") / F.col("t"))
    denominator_change = ratio_pct("n", "i") - ratio_pct("n", "t")
    true_rate = ratio_pct("n", "i")
    steps = F.array(
        F.struct(F.lit(1).alias("step_order"), F.lit("naive_rate").alias("step"), naive.alias("value_pct")),
        F.struct(F.lit(2).alias("step_order"), F.lit("not_true_no_shows").alias("step"), not_true.alias("value_pct")),
        F.struct(
            F.lit(3).alias("step_order"), F.lit("denominator_change").alias("step"), denominator_change.alias("value_pct")
        ),
        F.struct(F.lit(4).alias("step_order"), F.lit("true_rate").alias("step"), true_rate.alias("value_pct")),
    )
    return totals.select(F.inline(steps)).select(
        F.col("step_order").cast(T.IntegerType()), "step", F.col("value_pct").cast(T.DoubleType())
    )


def policy_status(fact: DataFrame) -> Column:
    """Written policy: any one-sided reschedule signal is flagged."""
    return F.when(
        (F.col("final_status") == "flagged_dq")
        | (F.col("rescheduled_to_id").isNotNull() & ~F.col("raw_status").eqNullSafe(F.lit("rescheduled"))),
        "flagged_dq",
    ).otherwise(F.col("final_status"))


def documented_policy(fact: DataFrame) -> DataFrame:
    """Rates under the written policy, where flagged slots leave every rate."""
    status = policy_status(fact)
    return fact.select(status.alias("policy_status")).agg(
        F.count(F.lit(1)).alias("total_slots"),
        count_where(F.col("policy_status") == "flagged_dq").alias("flagged_count"),
        count_where(F.col("policy_status").isin("attended", "no_show")).alias("intended_visits"),
        count_where(F.col("policy_status") == "no_show").alias("true_no_show_count"),
    ).withColumn("true_no_show_rate_pct", percent("true_no_show_count", "intended_visits"))


def patient_month_engagement(fact: DataFrame) -> DataFrame:
    """Engagement at patient-month grain, with the cancellation rate."""
    return (
        fact.groupBy("patient_id", "appointment_month")
        .agg(
            F.count(F.lit(1)).alias("total_appointments"),
            count_where(F.col("is_intended_visit")).alias("intended_visits"),
            count_where(_status_is("attended")).alias("attended_count"),
            count_where(F.col("is_true_no_show")).alias("true_no_show_count"),
            count_where(_status_is("rescheduled")).alias("rescheduled_count"),
            count_where(F.col("final_status").startswith("cancelled")).alias("cancelled_count"),
        )
        .withColumns(
            {
                "no_show_rate_pct": percent("true_no_show_count", "intended_visits"),
                "attended_rate_pct": percent("attended_count", "intended_visits"),
                "reschedule_rate_pct": percent("rescheduled_count", "total_appointments"),
                "cancellation_rate_pct": percent("cancelled_count", "total_appointments"),
            }
        )
    )


def true_rate_by(fact: DataFrame, keys: list[str | Column], with_total: bool = True) -> DataFrame:
    """Total, intended and true no-show counts and the true rate per key."""
    aggs = [
        count_where(F.col("is_intended_visit")).alias("intended_visits"),
        count_where(F.col("is_true_no_show")).alias("true_no_show_count"),
    ]
    if with_total:
        aggs.insert(0, F.count(F.lit(1)).alias("total_appointments"))
    return fact.groupBy(*keys).agg(*aggs).withColumn(
        "true_no_show_rate_pct", percent("true_no_show_count", "intended_visits")
    )


def no_show_by_provider(fact: DataFrame) -> DataFrame:
    """True no-show rate per provider (id and roster name) and month."""
    return true_rate_by(fact, ["doctor_id", "provider_name", "appointment_month"])


def no_show_by_weekday_hour(fact: DataFrame) -> DataFrame:
    """True no-show rate by weekday (0 Sunday) and hour of the slot."""
    return true_rate_by(fact, ["day_of_week", "hour_of_day"], with_total=False)


def no_show_by_segment(fact: DataFrame) -> DataFrame:
    """True no-show rate by age band, insurance plan and sex."""
    return true_rate_by(fact, ["age_band", "insurance_plan", "sex"])


def lead_band(booked_at: str, scheduled_for: str) -> Column:
    """Band of whole days booked ahead: same_day, 1_7, 8_30, 31_90, over_90, unknown."""
    days = whole_days_between(booked_at, scheduled_for)
    return (
        F.when(F.col(booked_at).isNull() | F.col(scheduled_for).isNull(), "unknown")
        .when(days <= 0, "same_day")
        .when(days <= 7, "1_7")
        .when(days <= 30, "8_30")
        .when(days <= 90, "31_90")
        .otherwise("over_90")
    )


def no_show_by_lead_time(fact: DataFrame) -> DataFrame:
    """True no-show rate of intended slots by booking lead time band."""
    return true_rate_by(
        fact.filter("is_intended_visit").withColumn("lead_band", lead_band("booked_at", "scheduled_for")),
        ["lead_band"],
        with_total=False,
    )


def clinic_rate_trend(fact: DataFrame) -> DataFrame:
    """Month-over-month change of the naive and true rates per location.

    The previous month comes from a self-join on (location, month - 1) of the
    small monthly aggregate, so no window has to hold a location's history.
    """
    monthly = fact.groupBy("location", "appointment_month").agg(
        F.count(F.lit(1)).alias("_total"),
        count_where(_status_is("no_show")).alias("_raw"),
        count_where(F.col("is_intended_visit")).alias("_intended"),
        count_where(F.col("is_true_no_show")).alias("_true"),
    ).select(
        "location",
        "appointment_month",
        percent("_raw", "_total").alias("naive_rate_pct"),
        percent("_true", "_intended").alias("true_rate_pct"),
        basis_points("_true", "_intended").alias("_true_bp"),
    )
    previous = monthly.select(
        F.col("location").alias("_p_location"),
        F.add_months(F.col("appointment_month").cast("date"), 1).cast(T.TimestampNTZType()).alias("_p_next"),
        F.col("_true_bp").alias("_p_true_bp"),
    )
    joined = monthly.join(
        previous,
        monthly.location.eqNullSafe(previous._p_location) & (monthly.appointment_month == previous._p_next),
        "left",
    )
    return joined.select(
        "location",
        "appointment_month",
        "naive_rate_pct",
        "true_rate_pct",
        ((F.col("_true_bp") - F.col("_p_true_bp")) / F.lit(100.0)).alias("true_rate_change"),
    )



def policy_rate_comparison(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per month: the naive rate beside the true rate under each rule set.

    ``naive_rate_pct`` is raw no-shows over all slots; ``true_rate_pct`` the
    implemented true rate; ``documented_rate_pct`` the written policy (any
    one-sided reschedule signal flagged, flagged slots out of every rate);
    ``confirmed_rate_pct`` the true rate after ledger decisions replace
    flagged statuses. One pass over the fact joined to the ledger.
    """
    from attendlens.operators.review import corrected_fact

    marked = fact.withColumns(
        {
            "_implemented_true": F.col("is_true_no_show"),
            "_implemented_intended": F.col("is_intended_visit"),
            "_policy_status": policy_status(fact),
        }
    )
    corrected = corrected_fact(marked, ledger)
    return corrected.groupBy("appointment_month").agg(
        F.expr("count(1) AS total_slots"),
        F.expr(S.count_where("final_status = 'no_show' AND NOT is_human_confirmed", "_raw")),
        F.expr(S.count_where("_implemented_true", "_true")),
        F.expr(S.count_where("_implemented_intended", "_intended")),
        F.expr(S.count_where("_policy_status = 'no_show'", "_doc_true")),
        F.expr(S.count_where("_policy_status IN ('attended', 'no_show')", "_doc_intended")),
        F.expr(S.count_where("is_true_no_show", "_conf_true")),
        F.expr(S.count_where("is_intended_visit", "_conf_intended")),
        F.expr(S.count_where("is_human_confirmed", "confirmed_slots")),
    ).selectExpr(
        "appointment_month",
        "total_slots",
        f"{S.pct('_raw', 'total_slots')} AS naive_rate_pct",
        f"{S.pct('_true', '_intended')} AS true_rate_pct",
        f"{S.pct('_doc_true', '_doc_intended')} AS documented_rate_pct",
        f"{S.pct('_conf_true', '_conf_intended')} AS confirmed_rate_pct",
        "confirmed_slots",
    )

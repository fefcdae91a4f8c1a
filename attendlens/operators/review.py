"""The human review loop: queue, decisions, ledger and corrections.

Slots whose status cannot be trusted go to a daily queue. Reviewers' decisions
arrive as a table; the earliest valid decision per slot is taken into an
append-only ledger, and the next run applies the ledger to the fact.

Picking one decision per slot is a ``min`` over a struct ordered by the tie
rules, i.e. an ordinary aggregation: it is combined map-side, so a slot with
a huge number of decisions never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.functions import policy as P
from attendlens.functions import rules as R
from attendlens.functions.expressions import clean_lower, count_where, percent, whole_days_between

QUEUE_COLUMNS = [
    "appointment_id",
    "patient_id",
    "doctor_id",
    "location",
    "appointment_type",
    "scheduled_for",
    "booked_at",
    "raw_status",
    "canonical_status",
    "cancel_reason",
    "rescheduled_to_id",
    "rescheduled_from_id",
    "has_rescheduled_status",
    "has_rescheduled_to_link",
    "is_chain_validated",
    "is_broken_chain",
    "target_appointment_id",
    "has_office_visit_charge",
    "has_no_show_fee",
    "has_late_cancel_fee",
    "total_billed",
    "age_band",
    "insurance_plan",
    "home_location",
    "provider_name",
    "specialty",
    "dq_reason",
    "billing_hint",
    "is_reviewed",
    "confirmed_status",
    "confirmed_by",
    "confirmed_at",
    "queue_generated_at",
]

CONFIRMED_COLUMNS = [
    "appointment_id",
    "patient_id",
    "doctor_id",
    "location",
    "appointment_type",
    "scheduled_for",
    "raw_status",
    "dq_reason",
    "billing_hint",
    "confirmed_status",
    "confirmed_by",
    "confirmed_at",
    "billing_signal_used",
    "queue_generated_at",
]

CONFIRMATION_COLUMNS = [
    "appointment_id",
    "patient_id",
    "appointment_month",
    "final_status",
    "is_true_no_show",
    "is_intended_visit",
    "is_human_confirmed",
]

LEDGER_COLUMNS = ["appointment_id", "confirmed_status", "confirmed_by", "confirmed_at", "appended_at"]


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast(T.TimestampNTZType())


def review_queue(facts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The flagged slots with a reason, a billing hint and empty reviewer fields.

    Works on the wide fact or the published fact: the two staging flags it
    carries follow from the cleaned status and the forward link.
    """
    return (
        facts.filter(F.col("final_status") == "flagged_dq")
        .withColumns(
            {
                "has_rescheduled_status": F.col("raw_status").eqNullSafe(F.lit("rescheduled")),
                "has_rescheduled_to_link": F.col("rescheduled_to_id").isNotNull(),
                "dq_reason": F.expr(R.dq_reason()),
                "billing_hint": F.expr(R.billing_hint()),
                **{
                    name: F.expr(expr)
                    for name, expr in R.review_placeholders(f"TIMESTAMP_NTZ'{as_of:%Y-%m-%d %H:%M:%S.%f}'").items()
                },
            }
        )
        .select(*QUEUE_COLUMNS)
    )


def choose_decisions(decisions: DataFrame, queue: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """Earliest valid decision per queued slot entered at or before ``as_of``.

    Without a ``queue``, any slot's: for callers that join the queue themselves.

    Valid means the status, trimmed of spaces and lower-cased, is a decision
    status. Ties on time go to the smallest reviewer name, then status.
    """
    candidates = (
        decisions.filter(F.col("confirmed_at") <= _ts(as_of))
        .withColumn("_status", clean_lower("confirmed_status"))
        .filter(F.col("_status").isin(*P.DECISION_STATUSES))
    )
    if queue is not None:
        candidates = candidates.join(queue.select("appointment_id").distinct(), "appointment_id", "left_semi")
    best = candidates.groupBy("appointment_id").agg(
        F.min(F.struct("confirmed_at", "confirmed_by", "_status")).alias("_best")
    )
    return best.select(
        "appointment_id",
        F.col("_best._status").alias("confirmed_status"),
        F.col("_best.confirmed_by").alias("confirmed_by"),
        F.col("_best.confirmed_at").alias("confirmed_at"),
    )


def confirmed_reviews(queue: DataFrame, chosen: DataFrame) -> DataFrame:
    """Queue rows that have a decision, with whether a billing signal was available."""
    filled = queue.drop("confirmed_status", "confirmed_by", "confirmed_at", "is_reviewed").join(
        chosen, "appointment_id", "inner"
    )
    return filled.withColumn("billing_signal_used", F.expr(R.billing_signal_used())).select(*CONFIRMED_COLUMNS)


def ledger_additions(chosen: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Chosen decisions for slots not yet in the ledger, stamped with ``as_of``."""
    return (
        chosen.join(ledger.select("appointment_id"), "appointment_id", "left_anti")
        .withColumn("appended_at", _ts(as_of))
        .select(*LEDGER_COLUMNS)
    )


def earliest_per_slot(ledger: DataFrame) -> DataFrame:
    """One ledger row per slot (the earliest), guarding joins against a repeated id."""
    best = ledger.groupBy("appointment_id").agg(
        F.min(F.struct("confirmed_at", "confirmed_by", "confirmed_status")).alias("_b")
    )
    return best.select(
        "appointment_id",
        F.col("_b.confirmed_status").alias("confirmed_status"),
        F.col("_b.confirmed_by").alias("confirmed_by"),
        F.col("_b.confirmed_at").alias("confirmed_at"),
    )


def corrected_fact(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """The fact with ledger decisions applied to flagged slots, all columns kept.

    A flagged slot with a ledger decision takes the reviewer's status; it is a
    true no-show when that status is no_show and an intended visit when it is
    attended or no_show. ``is_human_confirmed`` marks those rows. Ledger rows
    for slots that are not flagged change nothing.
    """
    decided = earliest_per_slot(ledger).selectExpr("appointment_id", "confirmed_status AS _confirmed")
    confirmed = "(final_status = 'flagged_dq' AND _confirmed IS NOT NULL)"
    replaced = {
        "final_status": f"CASE WHEN {confirmed} THEN _confirmed ELSE final_status END AS final_status",
        "is_true_no_show": f"CASE WHEN {confirmed} THEN _confirmed = 'no_show' ELSE is_true_no_show END "
        "AS is_true_no_show",
        "is_intended_visit": f"CASE WHEN {confirmed} THEN _confirmed IN ('attended', 'no_show') "
        "ELSE is_intended_visit END AS is_intended_visit",
    }
    return fact.join(decided, "appointment_id", "left").selectExpr(
        *[replaced.get(c, f"`{c}`") for c in fact.columns],
        f"coalesce({confirmed}, false) AS is_human_confirmed",
    )


def corrected_stored_fact(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """``corrected_fact`` of a fact that is stored, so that reading it twice is cheap.

    Decisions change flagged slots only, so no other rows are shuffled to meet the ledger.
    """
    flagged = F.expr("final_status <=> 'flagged_dq'")
    others = fact.filter(~flagged).withColumn("is_human_confirmed", F.lit(False))
    return corrected_fact(fact.filter(flagged), ledger).unionByName(others)


def apply_confirmations(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Confirmed flagged slots take the reviewer's status and re-enter the rates."""
    return corrected_fact(fact, ledger).select(*CONFIRMATION_COLUMNS)


def open_queue(queue: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Queued slots no ledger decision has resolved, with their age in days."""
    return queue.join(ledger.select("appointment_id"), "appointment_id", "left_anti").select(
        "appointment_id",
        "patient_id",
        "location",
        "scheduled_for",
        "dq_reason",
        "billing_hint",
        whole_days_between(F.col("scheduled_for"), _ts(as_of)).alias("age_days"),
    )


def queue_aging(open_rows: DataFrame) -> DataFrame:
    """Open backlog per reason and age band."""
    age = F.col("age_days")
    band = (
        F.when(age < 7, "under_7")
        .when(age <= 30, "7_30")
        .when(age <= 90, "31_90")
        .otherwise("over_90")
    )
    return open_rows.groupBy("dq_reason", band.alias("age_band")).agg(F.count(F.lit(1)).alias("open_rows"))


def reviewer_workload(decisions: DataFrame) -> DataFrame:
    """Decisions per reviewer and ISO week, with slots whose decisions disagree."""
    from attendlens.functions.expressions import week_start

    normalised = decisions.withColumn("_status", clean_lower("confirmed_status"))
    # A slot "changed" when its decisions carry more than one normalised status;
    # NULL counts as a status of its own.
    changed = (
        normalised.groupBy("appointment_id")
        .agg(F.count_distinct(F.coalesce(F.col("_status"), F.lit("\u0000"))).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("appointment_id", F.lit(True).alias("_changed"))
    )
    return (
        normalised.join(changed, "appointment_id", "left")
        .groupBy("confirmed_by", week_start("confirmed_at").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("decisions"),
            F.count_distinct("appointment_id").alias("distinct_slots"),
            F.count_distinct(F.when(F.col("_changed"), F.col("appointment_id"))).alias("changed"),
        )
    )


_AGREEMENT = {
    "likely_attended": "attended",
    "likely_no_show": "no_show",
    "likely_late_cancel": "cancelled_patient",
}


def billing_hint_agreement(reviews: DataFrame) -> DataFrame:
    """Per billing hint: reviewed rows and how often the reviewer agreed with it."""
    agrees = None
    for hint, status in _AGREEMENT.items():
        term = (F.col("billing_hint") == hint) & (F.col("confirmed_status") == status)
        agrees = term if agrees is None else agrees | term
    return (
        reviews.groupBy("billing_hint")
        .agg(F.count(F.lit(1)).alias("reviewed"), count_where(agrees).alias("agree"))
        .withColumn("agree_pct", percent("agree", "reviewed"))
    )


def top_k_per_group(
    df: DataFrame,
    keys: list[str],
    order: Column,
    k: int,
    salt_buckets: int = 64,
) -> DataFrame:
    """The k rows with the smallest ``order`` per group, without one task per group.

    Rows are first spread over ``salt_buckets`` sub-groups by a hash; each
    sub-group keeps its own k best, so the final ranking per group sees at
    most ``k * salt_buckets`` rows however large the group is.
    """
    staged = df.withColumn("_order", order).withColumn(
        "_salt", F.pmod(F.xxhash64("_order", F.lit("salt")), F.lit(salt_buckets))
    )
    first = Window.partitionBy(*keys, "_salt").orderBy("_order")
    candidates = staged.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") <= k).drop("_rn")
    final = Window.partitionBy(*keys).orderBy("_order")
    return (
        candidates.withColumn("_rn", F.row_number().over(final))
        .filter(F.col("_rn") <= k)
        .drop("_rn", "_order", "_salt")
    )


def review_audit_sample(queue: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Up to k queue rows per (location, reason), drawn uniformly by a seeded hash.

    Repeated rows are numbered, so that each is drawn for itself.
    """
    columns = ["appointment_id", "location", "dq_reason"]
    numbered = queue.select(columns).withColumn(
        "_copy", F.row_number().over(Window.partitionBy(columns).orderBy("appointment_id"))
    )
    order = F.xxhash64(F.lit(seed), *columns, "_copy")
    sample = top_k_per_group(numbered, ["location", "dq_reason"], order, k)
    return sample.select("appointment_id", "location", "dq_reason")


def reviewed_rows(queue: DataFrame) -> DataFrame:
    """Queue rows already marked reviewed, in the confirmed-reviews layout.

    The published queue is built with empty reviewer fields, so on a fresh
    queue this is empty; ``confirmed_reviews`` fills the fields first.
    """
    return (
        queue.filter(F.col("is_reviewed"))
        .withColumn("billing_signal_used", F.expr(R.billing_signal_used()))
        .select(*CONFIRMED_COLUMNS)
    )

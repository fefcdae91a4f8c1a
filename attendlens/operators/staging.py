"""Row-for-row clean-up of the four raw feeds.

Staging never drops or merges rows: repeated rows and ids stay, so the
checks downstream can see them. Every ``stage`` function is a single projection of
the rules in ``attendlens.functions.rules``. Jobs that need one row per slot
take ``latest_slots`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions import policy as P
from attendlens.functions import rules as R
from attendlens.functions.expressions import epoch_micros


def stage_patients(raw: DataFrame, reference_year: int = P.AGE_REFERENCE_YEAR) -> DataFrame:
    """Upper-case sex, lower-case plan and home location, add the age band."""
    return raw.selectExpr(
        "patient_id",
        "birth_year",
        f"{R.normalize_text('sex', 'upper')} AS sex",
        f"{R.normalize_text('insurance_plan')} AS insurance_plan",
        f"{R.normalize_text('home_location')} AS home_location",
        "CAST(registered_at AS TIMESTAMP_NTZ) AS registered_at",
        f"{R.age_band('birth_year', reference_year)} AS age_band",
    )


def stage_doctors(raw: DataFrame) -> DataFrame:
    """Lower-case specialty and location; flag providers whose is_active is false."""
    return raw.selectExpr(
        "doctor_id",
        "provider_name",
        f"{R.normalize_text('specialty')} AS specialty",
        f"{R.normalize_text('primary_location')} AS primary_location",
        "CAST(hired_at AS TIMESTAMP_NTZ) AS hired_at",
        "is_active",
        f"{R.inactive_provider()} AS is_inactive_with_history",
    )


def latest_slots(raw: DataFrame) -> DataFrame:
    """The last loaded row of each slot; slots whose last load holds differing rows are left out.

    The greatest and the least of a slot's last rows are found in one
    aggregation: they are equal if the rows don't differ.
    """
    details = [c for c in raw.columns if c not in ("appointment_id", "loaded_at")]
    row = f"struct({', '.join(details)})"
    return (
        raw.withColumn("at", F.coalesce(epoch_micros("loaded_at"), F.lit(-(1 << 62))))
        .groupBy("appointment_id")
        .agg(
            F.expr(f"max(struct(at, {row} AS row, loaded_at))").alias("last"),
            F.expr(f"min(struct(-at AS at, {row} AS row))").alias("other"),
        )
        .filter("last.row <=> other.row")
        .select("appointment_id", "last.row.*", "last.loaded_at")
    )


def stage_appointments(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean the status, add the canonical status and the four reschedule flags; ``keep`` more of the feed's columns."""
    cleaned = raw.selectExpr(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "location",
        f"{R.normalize_text('appointment_type')} AS appointment_type",
        "CAST(scheduled_for AS TIMESTAMP_NTZ) AS scheduled_for",
        "CAST(booked_at AS TIMESTAMP_NTZ) AS booked_at",
        "CAST(checked_in_at AS TIMESTAMP_NTZ) AS checked_in_at",
        "CAST(checkout_at AS TIMESTAMP_NTZ) AS checkout_at",
        "cancel_reason",
        "rescheduled_to_id",
        "rescheduled_from_id",
        f"{R.normalize_text('status', 'lower', trim=True)} AS raw_status",
        *keep,
    )
    return cleaned.selectExpr(
        "*",
        f"{R.canonical_status()} AS canonical_status",
        *[f"{expr} AS {name}" for name, expr in R.reschedule_flags().items()],
    )


def stage_billing(raw: DataFrame) -> DataFrame:
    """Lower-case the line type, flag recognised types and cross-month postings."""
    return raw.selectExpr(
        "billing_id",
        "appointment_id",
        "patient_id",
        f"{R.normalize_text('line_type')} AS line_type",
        "billed_amount",
        "insurance_covered",
        "patient_responsibility",
        "CAST(service_at AS TIMESTAMP_NTZ) AS service_at",
        "CAST(posted_at AS TIMESTAMP_NTZ) AS posted_at",
        *[f"{expr} AS {name}" for name, expr in R.line_type_flags().items()],
        f"{R.cross_month_posting()} AS is_cross_month_posting",
    )

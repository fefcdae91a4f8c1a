"""Patient and provider roster views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.functions.expressions import epoch_micros, surrogate_key


def patient_roster_dedup(patients: DataFrame) -> DataFrame:
    """One current record per patient id: the latest registration wins.

    Ties (exact repeats included) go to the smallest (plan, home, sex, birth
    year), NULLs last. The choice is a ``min`` over an ordering struct, so it
    is an ordinary combinable aggregation whatever the number of versions.
    """
    reg = F.col("registered_at")
    order = F.struct(
        reg.isNull().alias("k0"),
        (-epoch_micros(reg)).alias("k1"),
        F.col("insurance_plan").isNull().alias("k2"),
        F.col("insurance_plan").alias("k3"),
        F.col("home_location").isNull().alias("k4"),
        F.col("home_location").alias("k5"),
        F.col("sex").isNull().alias("k6"),
        F.col("sex").alias("k7"),
        F.col("birth_year").isNull().alias("k8"),
        F.col("birth_year").alias("k9"),
        F.struct("birth_year", "sex", "insurance_plan", "home_location", "registered_at", "age_band").alias(
            "row"
        ),
    )
    best = patients.groupBy("patient_id").agg(
        F.min(order).alias("_best"), F.count(F.lit(1)).alias("versions")
    )
    return best.select(
        "patient_id",
        "_best.row.birth_year",
        "_best.row.sex",
        "_best.row.insurance_plan",
        "_best.row.home_location",
        "_best.row.registered_at",
        "_best.row.age_band",
        F.col("versions").cast(T.LongType()),
    )


def latest_provider_records(doctors: DataFrame) -> DataFrame:
    """One record per provider: the one hired last, of those the last by name and the other columns."""
    others = [c for c in doctors.columns if c not in ("doctor_id", "hired_at")]
    latest = doctors.groupBy("doctor_id").agg(F.max(F.struct("hired_at", *others)).alias("latest"))
    return latest.select("doctor_id", "latest.*").select(doctors.columns)


def inactive_provider_activity(doctors: DataFrame, appts: DataFrame) -> DataFrame:
    """Slot volume of providers flagged inactive, one row per such roster row.

    Slots are aggregated per doctor before the join, so the roster meets one
    row per doctor however many slots each has.
    """
    per_doctor = appts.filter(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("slot_count"),
        F.min("scheduled_for").alias("first_slot"),
        F.max("scheduled_for").alias("last_slot"),
    )
    inactive = doctors.filter("is_inactive_with_history").select("doctor_id", "provider_name")
    return inactive.join(per_doctor, "doctor_id", "left").select(
        "doctor_id",
        "provider_name",
        F.coalesce("slot_count", F.lit(0).cast(T.LongType())).alias("slot_count"),
        "first_slot",
        "last_slot",
    )


def surrogate_keys(appts: DataFrame) -> DataFrame:
    """One hashed key per distinct slot id: lower-case hex MD5 of its decimal text."""
    return appts.select("appointment_id").distinct().select(
        "appointment_id", surrogate_key("appointment_id").alias("appointment_sk")
    )


def walk_in_records(patients: DataFrame) -> DataFrame:
    """Ids of the placeholder records that unregistered walk-ins share."""
    return patients.filter("sex = 'U' AND birth_year IS NULL AND home_location IS NULL").select("patient_id").distinct()

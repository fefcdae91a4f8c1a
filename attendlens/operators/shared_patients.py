"""How many patients clinics share, from stored summaries that can be merged over any months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions.expressions import clean_lower, month_start

#: Theta sketches keep up to 2^16 hashed patients: counts are exact up to that, then within about 0.8 %.
SKETCH_LOG_SIZE = 16


def patient_summaries(slots: DataFrame) -> DataFrame:
    """One sketch of the patients seen per ``clinic`` and ``month``, from staged slots."""
    return (
        slots.filter("canonical_status = 'attended' AND location IS NOT NULL AND scheduled_for IS NOT NULL")
        .filter("patient_id IS NOT NULL")
        .groupBy(clean_lower("location").alias("clinic"), month_start("scheduled_for").alias("month"))
        .agg(F.theta_sketch_agg("patient_id", SKETCH_LOG_SIZE).alias("patients"))
    )


def shared_patients(summaries: DataFrame, first_month: dt.datetime, last_month: dt.datetime) -> DataFrame:
    """Distinct patients of each pair of clinics, and of both, over the given months (included).

    Reads nothing but ``patient_summaries``. There is one row per clinic before they are paired.
    """
    clinics = summaries.filter(
        F.col("month").between(F.lit(first_month).cast("timestamp_ntz"), F.lit(last_month).cast("timestamp_ntz"))
    ).groupBy("clinic").agg(F.theta_union_agg("patients", SKETCH_LOG_SIZE).alias("patients"))
    a, b = (clinics.select(F.col("clinic").alias(f"clinic_{x}"), F.col("patients").alias(x)) for x in "ab")
    return a.join(b, F.col("clinic_a") < F.col("clinic_b")).select(
        "clinic_a", "clinic_b",
        F.theta_sketch_estimate("a").alias("patients_a"), F.theta_sketch_estimate("b").alias("patients_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_patients"),
    )

"""Restatement: which published monthly figures change when late rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.operators.marts import MONTH_KEYS

_COMPARED = [
    "total_appointments",
    "intended_visits",
    "attended_count",
    "true_no_show_count",
    "rescheduled_count",
    "cancelled_patient_count",
    "cancelled_clinic_count",
    "flagged_dq_count",
    "true_no_show_rate_pct",
    "attended_rate_pct",
    "reschedule_rate_pct",
    "cancellation_rate_pct",
]


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys present in either monthly mart whose counts or rates differ.

    Both marts are small (one row per month, location, specialty and type), so
    the full outer join on the null-safe keys is cheap.
    """
    b = before.select(
        *[F.col(k).alias(f"b_{k}") for k in MONTH_KEYS], *[F.col(c).alias(f"b_{c}") for c in _COMPARED],
        F.lit(True).alias("_in_b"),
    )
    a = after.select(
        *[F.col(k).alias(f"a_{k}") for k in MONTH_KEYS], *[F.col(c).alias(f"a_{c}") for c in _COMPARED],
        F.lit(True).alias("_in_a"),
    )
    cond = None
    for k in MONTH_KEYS:
        term = F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}"))
        cond = term if cond is None else cond & term
    joined = b.join(a, cond, "full_outer")
    differs = F.col("_in_b").isNull() | F.col("_in_a").isNull()
    for c in _COMPARED:
        differs = differs | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    zero = F.lit(0).cast(T.LongType())
    return joined.filter(differs).select(
        *[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in MONTH_KEYS],
        F.coalesce(F.col("b_total_appointments"), zero).alias("before_total"),
        F.coalesce(F.col("a_total_appointments"), zero).alias("after_total"),
        F.col("b_true_no_show_rate_pct").alias("before_rate"),
        F.col("a_true_no_show_rate_pct").alias("after_rate"),
    )

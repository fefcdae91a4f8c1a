"""Approximate aggregates: sketches combined map-side, never exact sets per group.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group and
``percentile_approx`` a quantile summary; both are partial aggregates, so a
group holding a large share of the rows costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.functions.expressions import hours_between, month_start

# Relative standard deviation of the distinct-count sketch (HLL++ with 2^14
# registers); three standard deviations stay well inside a 5% error.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_month(appts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patients per location (as keyed) and month."""
    return (
        appts.filter(F.col("patient_id").isNotNull())
        .groupBy("location", month_start("scheduled_for").alias("month"))
        .agg(F.approx_count_distinct("patient_id", rsd).cast(T.LongType()).alias("distinct_patients"))
    )


def approx_lead_time_quantiles(appts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of booking lead time in hours."""
    lead = hours_between("booked_at", "scheduled_for")
    quantiles = F.percentile_approx("lead_hours", [0.5, 0.9], accuracy)
    return (
        appts.filter(F.col("booked_at").isNotNull() & F.col("scheduled_for").isNotNull())
        .select("location", F.lower("appointment_type").alias("appointment_type"), lead.alias("lead_hours"))
        .groupBy("location", "appointment_type")
        .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"))
        .select(
            "location",
            "appointment_type",
            "rows",
            F.col("_q")[0].alias("p50_lead_hours"),
            F.col("_q")[1].alias("p90_lead_hours"),
        )
    )


def top_no_show_patients(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k patients with the most true no-shows.

    Counting is an ordinary combinable aggregation (one partial row per
    patient per task, so the walk-in placeholder is no hot spot), and the
    top-k is taken per partition before the final merge, so neither step
    gathers a whole group or the whole table in one task.
    """
    counts = (
        fact.filter(F.col("is_true_no_show") & F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("true_no_show_count"))
    )
    return counts.orderBy(F.desc("true_no_show_count"), F.asc("patient_id")).limit(k)

"""Whether patients come back after a visit that they attended or missed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendlens.functions.expressions import epoch_micros, percent
from attendlens.operators.capacity import settled_visits
from attendlens.operators.roster import walk_in_records

DAY = 86_400_000_000
HORIZONS = (30, 90, 180)


def patient_return_rates(
    appts: DataFrame, patients: DataFrame, data_end: dt.datetime, horizons: tuple[int, ...] = HORIZONS
) -> DataFrame:
    """Share of visits after which the patient attended again within each horizon (days).

    Only visits whose whole horizon lies before ``data_end`` count. The next
    attended visit is looked up within the day first, then among the patient's
    days. So no task has to hold all visits of one patient: the record that
    unregistered walk-ins share has a good part of them.
    """
    visits = settled_visits(appts.filter("patient_id IS NOT NULL AND scheduled_for IS NOT NULL")).select(
        "patient_id", "clinic", "outcome", epoch_micros("scheduled_for").alias("at")
    ).withColumn("day", F.expr(f"at div {DAY}"))
    attended = F.when(F.col("outcome") == "attended", F.col("at"))
    # Latest first, as a window may then grow row by row.
    later_that_day = Window.partitionBy("patient_id", "day").orderBy(-F.col("at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    later_days = Window.partitionBy("patient_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    walk_ins = walk_in_records(patients).withColumn("is_walk_in", F.lit(True))
    days = (
        visits.groupBy("patient_id", "day").agg(F.min(attended).alias("first"))
        .withColumn("next_day_at", F.min("first").over(later_days))
        .join(walk_ins, "patient_id", "left")
        .select("patient_id", "day", "next_day_at", F.coalesce("is_walk_in", F.lit(False)).alias("is_walk_in"))
    )
    followed = visits.withColumn("same_day_at", F.min(attended).over(later_that_day)).join(days, ["patient_id", "day"])
    wait = "coalesce(same_day_at, next_day_at) - at"
    end = epoch_micros(F.lit(data_end).cast("timestamp_ntz"))
    counts = followed.withColumn("end", end).groupBy("clinic", "is_walk_in", "outcome").agg(*[
        F.expr(f"count_if(at + {d * DAY} <= end{more}) AS {name}_{d}")
        for d in horizons for name, more in (("observed", ""), ("returned", f" AND {wait} <= {d * DAY}"))
    ])
    rows = ", ".join(f"{d}, observed_{d}, returned_{d}" for d in horizons)
    return (
        counts.selectExpr(
            "clinic", "is_walk_in", "outcome",
            f"stack({len(horizons)}, {rows}) AS (horizon_days, observed_visits, returned_visits)",
        )
        .filter("observed_visits > 0")
        .withColumn("returned_pct", percent("returned_visits", "observed_visits"))
    )


#: Statuses by which a patient gives up a slot.
GIVEN_UP = ("cancelled_patient", "cancelled_unknown", "rescheduled")


def booking_loops(slots: DataFrame, walk_ins: DataFrame, min_slots: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_slots`` slots that a patient booked and gave up, and the status that ended each.

    ``slots`` are staged slots, one row each. Slots that the clinic cancelled say
    nothing about the patient and are passed over. A patient's slots are walked in
    order of time; the record that walk-ins share, which holds a good part of all slots, isn't one patient.
    """
    given_up = F.col("canonical_status").isin(*GIVEN_UP)
    in_order = Window.partitionBy("patient_id").orderBy("scheduled_for", "appointment_id")
    return (
        slots.filter("patient_id IS NOT NULL AND scheduled_for IS NOT NULL AND canonical_status <> 'cancelled_clinic'")
        .join(walk_ins, "patient_id", "left_anti")
        .withColumn("run", F.count_if(~given_up).over(in_order))
        .withColumn("next_status", F.lead("canonical_status").over(in_order))
        .filter(given_up)
        .withColumn("slot", F.struct("scheduled_for", "appointment_id", "next_status"))
        .groupBy("patient_id", "run")
        .agg(F.min("slot").alias("first"), F.max("slot").alias("last"), F.count(F.lit(1)).alias("slots"))
        .filter(F.col("slots") >= min_slots)
        .select(
            "patient_id", F.col("first.appointment_id").alias("first_appointment_id"),
            F.col("last.appointment_id").alias("last_appointment_id"), "slots", F.col("last.next_status").alias("ended_by"),
        )
    )

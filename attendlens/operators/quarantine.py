"""One trusted row per booked slot; slots that can't have one are set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions.expressions import epoch_micros
from attendlens.session import workspace


def latest_slots(appts: DataFrame, patients: DataFrame) -> DataFrame:
    """The row loaded last of every slot, with ``reason`` if the slot can't be trusted.

    Reasons: ``conflicting_rows`` (different rows share the latest load),
    ``no_patient`` and ``unknown_patient``. Few slots are loaded twice and few
    name an unknown patient, so the ids of those are listed first; most slots'
    rows then needn't be shuffled to be judged. Of a repeated slot the smallest
    and the greatest of the latest rows are compared, which needs no list of its rows.
    """
    repeated = _listed(
        appts.groupBy(F.col("appointment_id").alias("repeated")).count().filter("count > 1").select("repeated")
    )
    named = appts.select(F.col("patient_id").alias("unknown")).filter("unknown IS NOT NULL").distinct()
    unknown = _listed(named.join(patients, F.col("unknown") == patients["patient_id"], "left_anti"))
    is_repeated = F.expr("appointment_id <=> repeated")
    once = appts.join(repeated, is_repeated, "left_anti").withColumn("conflicts", F.lit(False))
    judged = once.unionByName(_latest_of_repeated(appts.join(repeated, is_repeated, "left_semi")))
    return judged.join(unknown, F.col("patient_id") == F.col("unknown"), "left").select(
        *appts.columns,
        F.expr("""CASE WHEN conflicts THEN 'conflicting_rows' WHEN patient_id IS NULL THEN 'no_patient'
            WHEN unknown IS NOT NULL THEN 'unknown_patient' END""").alias("reason"),
    )


def _latest_of_repeated(appts: DataFrame) -> DataFrame:
    """The greatest of each slot's latest rows, and whether they differ (``conflicts``)."""
    row = F.struct(*[c for c in appts.columns if c not in ("appointment_id", "loaded_at")])
    oldest_last = F.coalesce(-epoch_micros("loaded_at"), F.lit((1 << 63) - 1))
    slots = appts.groupBy("appointment_id").agg(
        F.max(F.struct("loaded_at", row.alias("row"))).alias("greatest"),
        F.min(F.struct(oldest_last.alias("age"), row.alias("row"))).alias("smallest"),
    )
    return slots.select(
        "appointment_id", "greatest.row.*", "greatest.loaded_at",
        F.expr("NOT (greatest.row <=> smallest.row)").alias("conflicts"),
    )


def _listed(ids: DataFrame) -> DataFrame:
    """The ids as read back from a file, whose known size lets Spark broadcast a short list."""
    path = workspace(ids.sparkSession, "quarantine")
    ids.write.parquet(path)
    return ids.sparkSession.read.schema(ids.schema).parquet(path)

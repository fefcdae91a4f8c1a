"""Alert on moved visits whose new slot never arrives.

A slot keyed as rescheduled should soon be followed by the slot that replaces it.
Each load's slots are kept beside the stream's checkpoint, with the few columns that
links need. Once a later load than a move's ``alert_at`` was read, the move is looked up
once among the slots loaded till then: so a micro-batch judges only the moves whose time ended with it,
and what waits lies in files, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attendlens.functions.sql import clean_lower
from attendlens.sources.feeds import APPOINTMENTS
from attendlens.streaming import changelog

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("scheduled_for", T.TimestampNTZType()),
        T.StructField("alert_at", T.TimestampNTZType()),
    ]
)
_LINK_COLUMNS = ["appointment_id", "patient_id", "scheduled_for", "rescheduled_to_id", "rescheduled_from_id", "loaded_at"]
LINK_SCHEMA = T.StructType([*[APPOINTMENTS[c] for c in _LINK_COLUMNS], T.StructField("is_move", T.BooleanType())])


def unanswered_moves(moves: DataFrame, slots: DataFrame) -> DataFrame:
    """Those of ``moves`` that no other slot of the same patient answers by their ``alert_at``.

    A slot answers a move that names it, or that it names as its origin. NULL never matches.
    """
    arrived = slots.select(
        F.col("appointment_id").alias("new_id"), F.col("patient_id").alias("new_patient_id"),
        F.col("rescheduled_from_id").alias("origin_id"), F.col("loaded_at").alias("arrived_at"),
    ).filter("new_patient_id IS NOT NULL")
    in_time = "patient_id = new_patient_id AND appointment_id <> new_id AND arrived_at <= alert_at"
    return moves.join(
        arrived.filter("origin_id IS NOT NULL"), F.expr(f"appointment_id = origin_id AND {in_time}"), "left_anti"
    ).join(arrived, F.expr(f"rescheduled_to_id = new_id AND {in_time}"), "left_anti")


def start_stalled_move_alerts(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str, wait_days: int = 30
) -> StreamingQuery:
    """Raise an alert per moved slot whose new slot hasn't arrived ``wait_days`` after the move was loaded.

    Slots land in ``landing_dir`` in load order. An alert is raised as soon as a later load than its
    ``alert_at`` was read, and isn't withdrawn. Each micro-batch writes its slots and its alerts to folders of
    its own and overwrites them when repeated, so a restart raises none twice. A move without a patient always stalls.
    """
    store = f"{checkpoint_dir.rstrip('/')}/slots"

    def publish(batch: DataFrame, batch_id: int) -> None:
        is_move = F.expr(f"{clean_lower('status')} = 'rescheduled'").alias("is_move")
        changelog.write_version(batch.select(*_LINK_COLUMNS, is_move), store, batch_id)
        slots = changelog.read_log(spark, store, LINK_SCHEMA)
        newest, before = slots.agg(
            F.max("loaded_at"), F.max(F.when(F.col(changelog.VERSION) < batch_id, F.col("loaded_at")))
        ).first()
        moves = (
            slots.filter("is_move")
            .withColumn("alert_at", F.expr(f"loaded_at + INTERVAL {int(wait_days)} DAYS"))
            .filter(F.col("alert_at") < F.lit(newest).cast("timestamp_ntz"))
        )
        if before is not None:
            moves = moves.filter(F.col("alert_at") >= F.lit(before).cast("timestamp_ntz"))
        moves = moves.select("appointment_id", "patient_id", "scheduled_for", "rescheduled_to_id", "alert_at").distinct()
        changelog.write_version(unanswered_moves(moves, slots).select(*ALERT_SCHEMA.fieldNames()), output_dir, batch_id)

    slots = spark.readStream.schema(APPOINTMENTS).parquet(landing_dir)
    return slots.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish).start()


def raised_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return changelog.read_log(spark, output_dir, ALERT_SCHEMA).drop(changelog.VERSION)

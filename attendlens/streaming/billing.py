"""Keep the per-appointment billing roll-up current as claim lines arrive.

The roll-up is a stateful streaming aggregation with no watermark, so a
claim line is never dropped for arriving late: its appointment's running
flags, sums and count live in the state store (RocksDB-backed in the
recommended session settings) and the changed rows go to an upsert log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attendlens.operators.facts import billing_signals
from attendlens.operators.staging import stage_billing
from attendlens.sources.feeds import BILLING_LINES, conform
from attendlens.streaming import changelog

_TOTAL = T.DecimalType(28, 2)
SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("has_office_visit_charge", T.BooleanType()),
        T.StructField("has_no_show_fee", T.BooleanType()),
        T.StructField("has_late_cancel_fee", T.BooleanType()),
        T.StructField("total_billed", _TOTAL),
        T.StructField("total_insurance_covered", _TOTAL),
        T.StructField("total_patient_responsibility", _TOTAL),
        T.StructField("has_cross_month_posting", T.BooleanType()),
        T.StructField("billing_line_count", T.LongType()),
    ]
)


def billing_signals_stream(lines: DataFrame) -> DataFrame:
    """The running roll-up over a stream of raw billing lines."""
    return billing_signals(stage_billing(conform(lines, BILLING_LINES, "billing_lines")))


def start_billing_signals(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the roll-up over Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(BILLING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    signals = billing_signals_stream(reader.parquet(landing_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_version(batch, output_dir, batch_id)

    return (
        signals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .start()
    )


def current_billing_signals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The roll-up as of the last processed batch."""
    return changelog.current(spark, output_dir, SIGNALS_SCHEMA, ["appointment_id"])

"""Track the newest event and load time per feed as loads stream in.

Both feeds are read as streams, mapped to one (feed, event time, load time)
shape and unioned; a streaming aggregation per feed keeps the newest times
and the count of rows loaded more than ``late_after`` after their event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attendlens.functions.expressions import count_where, micros_between
from attendlens.sources.feeds import APPOINTMENTS, BILLING_LINES
from attendlens.streaming import changelog

FRESHNESS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("newest_event_at", T.TimestampNTZType()),
        T.StructField("newest_loaded_at", T.TimestampNTZType()),
        T.StructField("late_rows", T.LongType()),
    ]
)

# Feed name, stream schema and the event-time column it is judged by.
MONITORED = (("appointments", APPOINTMENTS, "booked_at"), ("billing_lines", BILLING_LINES, "posted_at"))


def feed_freshness_stream(events: DataFrame, late_after: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """Per feed: newest event time, newest load time, rows loaded late."""
    limit_micros = int(late_after.total_seconds() * 1_000_000)
    late = F.col("event_at").isNotNull() & (micros_between("event_at", "loaded_at") > F.lit(limit_micros))
    return events.groupBy("feed").agg(
        F.max("event_at").alias("newest_event_at"),
        F.max("loaded_at").alias("newest_loaded_at"),
        count_where(late).alias("late_rows"),
    )


def start_freshness_monitor(
    spark: SparkSession,
    landing_dirs: dict[str, str],
    checkpoint_dir: str,
    output_dir: str,
) -> StreamingQuery:
    """Start the monitor over the feeds' landing folders (keyed by feed name)."""
    streams = []
    for feed, schema, column in MONITORED:
        stream = spark.readStream.schema(schema).parquet(landing_dirs[feed])
        streams.append(
            stream.select(
                F.lit(feed).alias("feed"),
                F.col(column).cast(T.TimestampNTZType()).alias("event_at"),
                F.col("loaded_at").cast(T.TimestampNTZType()).alias("loaded_at"),
            )
        )
    events = streams[0].unionByName(streams[1])

    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_version(batch, output_dir, batch_id)

    return (
        feed_freshness_stream(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .start()
    )


def current_freshness(spark: SparkSession, output_dir: str) -> DataFrame:
    return changelog.current(spark, output_dir, FRESHNESS_SCHEMA, ["feed"])

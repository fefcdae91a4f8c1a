"""Raw feed schemas and readers.

Each feed has a declared schema. Reading fails on a missing column, drops
columns the feed does not declare, and casts every declared column to its
declared type, so operators never see a surprise type. Parquet column
pruning and predicate pushdown still apply because the cast is a projection
over the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

PATIENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("insurance_plan", T.StringType()),
    T.StructField("home_location", T.StringType()),
    T.StructField("registered_at", TS),
])

DOCTORS = T.StructType([
    T.StructField("doctor_id", T.LongType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("specialty", T.StringType()),
    T.StructField("primary_location", T.StringType()),
    T.StructField("hired_at", TS),
    T.StructField("is_active", T.BooleanType()),
])

APPOINTMENTS = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("doctor_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("appointment_type", T.StringType()),
    T.StructField("scheduled_for", TS),
    T.StructField("booked_at", TS),
    T.StructField("checked_in_at", TS),
    T.StructField("checkout_at", TS),
    T.StructField("cancel_reason", T.StringType()),
    T.StructField("rescheduled_to_id", T.LongType()),
    T.StructField("rescheduled_from_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("loaded_at", TS),
])

BILLING_LINES = T.StructType([
    T.StructField("billing_id", T.LongType()),
    T.StructField("appointment_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("line_type", T.StringType()),
    T.StructField("billed_amount", MONEY),
    T.StructField("insurance_covered", MONEY),
    T.StructField("patient_responsibility", MONEY),
    T.StructField("service_at", TS),
    T.StructField("posted_at", TS),
    T.StructField("loaded_at", TS),
])

REVIEW_DECISIONS = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("confirmed_status", T.StringType()),
    T.StructField("confirmed_by", T.StringType()),
    T.StructField("confirmed_at", TS),
])

CONFIRMED_LEDGER = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("confirmed_status", T.StringType()),
    T.StructField("confirmed_by", T.StringType()),
    T.StructField("confirmed_at", TS),
    T.StructField("appended_at", TS),
])

PROVIDER_SLOTS = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("doctor_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("starts_at", TS),
    T.StructField("length_minutes", T.IntegerType()),
    T.StructField("appointment_id", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "doctors": DOCTORS,
    "appointments": APPOINTMENTS,
    "billing_lines": BILLING_LINES,
    "review_decisions": REVIEW_DECISIONS,
    "confirmed_ledger": CONFIRMED_LEDGER,
    "provider_slots": PROVIDER_SLOTS,
}

# Feeds carrying a load time, for restating marts as of an earlier load.
LOAD_TIME_COLUMN = {"appointments": "loaded_at", "billing_lines": "loaded_at"}


class FeedSchemaError(ValueError):
    """A feed lacks a declared column."""


def conform(df: DataFrame, schema: T.StructType, name: str = "feed") -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Built as one ``selectExpr`` so the projection costs a single call into
    the JVM however many columns the feed has.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise FeedSchemaError(f"{name} lacks declared columns: {', '.join(missing)}")
    return df.selectExpr(
        *[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields]
    )


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(
    spark: SparkSession,
    root: str,
    name: str,
    loaded_before: dt.datetime | None = None,
) -> DataFrame:
    """Read one raw feed from ``<root>/<name>.parquet`` with its declared schema.

    Every read checks the files' own schema and fails on a missing column, as
    a feed may change between two reads. ``loaded_before`` keeps only
    rows loaded at or before that instant, for feeds that carry a load time;
    the filter reaches the Parquet scan.
    """
    df = conform(spark.read.parquet(feed_path(root, name)), SCHEMAS[name], name)
    if loaded_before is not None and name in LOAD_TIME_COLUMN:
        df = df.filter(F.col(LOAD_TIME_COLUMN[name]) <= F.lit(loaded_before).cast(TS))
    return df

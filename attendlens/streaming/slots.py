"""Maintain the slot fact and the monthly mart incrementally from streams.

Slots and billing lines arrive as streams. Every micro-batch of slots stores
its raw rows (``<store>/slots``, one idempotent folder per batch) and works out
the fact rows of the slots it carries. Of the slots loaded before, only two
kinds are done again:

* those that it carries once more;
* origins whose forward link names one of its slots (a target arriving later can
  validate an earlier origin).

Slots and their fact rows are filed by ranges of slot ids, and a refresh reads
only the folders that it needs. Ids are given out as slots are booked, so a day's
load meets recent ranges and most of the history isn't touched.

Fact rows go to an upsert log keyed by slot, beside the ids of the slots done
again, so a slot's rows are replaced in place. A slot's status doesn't depend on
its bills, so billing lines are only stored as they arrive (``<store>/billing``);
whoever reads the fact finds every slot with all its lines so far.

The monthly counts are those of the version before, less the slots' former rows,
plus their new ones. A refresh counts once its version is committed; what a
stopped one left behind is overwritten by the next, so a batch that is run again
ends with the same mart.

Refreshes of one store take turns, each with the next version, so only one
application may write to a store at a time.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from attendlens.functions import rules as R
from attendlens.operators import marts
from attendlens.operators.facts import SURROGATE_KEY, billing_signals, build_facts, fact_appointments
from attendlens.operators.staging import stage_appointments, stage_billing
from attendlens.sources.feeds import APPOINTMENTS, BILLING_LINES
from attendlens.streaming import changelog

_COUNTS = [
    "total_appointments",
    "intended_visits",
    "attended_count",
    "true_no_show_count",
    "rescheduled_count",
    "cancelled_patient_count",
    "cancelled_clinic_count",
    "flagged_dq_count",
]

MONTH_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("appointment_month", T.TimestampNTZType()),
        T.StructField("location", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("appointment_type", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in _COUNTS]
)


#: Slot ids in one range: about 200 MB of raw slots.
IDS_PER_RANGE = 2_000_000
#: Ranges are filed in this many folders in turn. Every task writes a file for each folder it meets, so a load of
#: widely spread ids would else spend most of its time on countless small files.
RANGE_FOLDERS = 16
RANGE = "id_range"
COMMIT_SCHEMA = T.StructType([T.StructField("committed", T.LongType())])
LINKS = T.StructType([APPOINTMENTS["appointment_id"], APPOINTMENTS["rescheduled_to_id"]])
SLOT_IDS = T.StructType([APPOINTMENTS["appointment_id"]])
#: Fact columns that follow from the slot id and the billing lines whenever the fact is read.
ON_READING = {**R.billing_defaults(), "appointment_sk": SURROGATE_KEY}


class SlotFactStore:
    """Stores and logs behind the incremental slot fact."""

    def __init__(
        self,
        spark: SparkSession,
        store_root: str,
        patients: DataFrame,
        doctors: DataFrame,
        static_billing: DataFrame | None = None,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        from attendlens.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.root = store_root.rstrip("/")
        self.patients = patients
        self.doctors = doctors
        self.static_billing = static_billing
        self.ids_per_range = ids_per_range
        self._refreshing = threading.Lock()

    # ------------------------------------------------------------ stores
    def _range_of(self, id_col: str) -> Column:
        return F.expr(f"pmod({id_col} div {self.ids_per_range}, {RANGE_FOLDERS})")

    def _ranges(self, ids: DataFrame) -> list[int]:
        """The range folders of the ids in the only column."""
        id_col = ids.columns[0]
        return [r[0] for r in ids.filter(F.col(id_col).isNotNull()).select(self._range_of(id_col)).distinct().collect()]

    def _stored(self, name: str, schema: T.StructType, ranges: list[int]) -> DataFrame:
        """The stored rows with their ``batch``, from the files of these ranges alone."""
        full = T.StructType([*schema.fields, T.StructField("batch", T.StringType()), T.StructField(RANGE, T.LongType())])
        try:
            rows = self.spark.read.schema(full).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], full)
        return rows.filter(F.col(RANGE).isin(ranges))

    def _store(self, name: str, rows: DataFrame, batch_id: int, id_col: str = "appointment_id") -> None:
        rows.withColumn(RANGE, self._range_of(id_col)).write.mode("overwrite").partitionBy(RANGE).parquet(
            self._batch_folder(name, batch_id), compression="zstd"
        )

    def _batch_folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={_batch_name(batch_id)}"

    def _billing(self) -> DataFrame:
        if self.static_billing is not None:
            return self.static_billing
        try:
            return self.spark.read.schema(BILLING_LINES).parquet(f"{self.root}/billing")
        except AnalysisException:
            return self.spark.createDataFrame([], BILLING_LINES)

    # -------------------------------------------------------------- logs
    @property
    def fact_log(self) -> str:
        return f"{self.root}/fact"

    @property
    def month_log(self) -> str:
        return f"{self.root}/month_counts"

    @cached_property
    def fact_schema(self) -> T.StructType:
        return fact_appointments(
            build_facts(
                stage_appointments(self.spark.createDataFrame([], APPOINTMENTS)),
                stage_billing(self.spark.createDataFrame([], BILLING_LINES)),
                self.patients,
                self.doctors,
            )
        ).schema

    def _version(self) -> int:
        """The newest committed version, 0 before the first. There is one small row per version."""
        commits = changelog.read_log(self.spark, f"{self.root}/commits", COMMIT_SCHEMA)
        return commits.agg(F.max("committed")).first()[0] or 0

    @cached_property
    def _log_schema(self) -> T.StructType:
        kept = [field for field in self.fact_schema.fields if field.name not in ON_READING]
        return T.StructType([*kept, T.StructField(RANGE, T.LongType())])

    def _logged(self, version: int) -> DataFrame:
        return changelog.read_log(self.spark, self.fact_log, self._log_schema).filter(F.col(changelog.VERSION) <= version)

    def current_fact(self) -> DataFrame:
        """The maintained fact."""
        version = self._version()
        redone = changelog.read_log(self.spark, f"{self.root}/redone", SLOT_IDS).filter(F.col(changelog.VERSION) <= version)
        last = redone.groupBy("appointment_id").agg(F.max(changelog.VERSION).alias("last")).alias("redone")
        log = self._logged(version).alias("log")
        current = log.join(
            last, F.expr(f"log.appointment_id = redone.appointment_id AND log.{changelog.VERSION} < redone.last"), "left_anti"
        )
        return current.join(billing_signals(stage_billing(self._billing())), "appointment_id", "left").selectExpr(
            *[f"{ON_READING.get(c, c)} AS {c}" for c in self.fact_schema.fieldNames()]
        )

    def current_month_counts(self) -> DataFrame:
        return self._month_counts_at(self._version()).filter(F.col("total_appointments") > 0)

    def _month_counts_at(self, version: int) -> DataFrame:
        if not version:
            return self.spark.createDataFrame([], MONTH_COUNTS_SCHEMA)
        return self.spark.read.schema(MONTH_COUNTS_SCHEMA).parquet(changelog.version_folder(self.month_log, version))

    # ----------------------------------------------------------- refresh
    def refresh(self, batch_id: int) -> None:
        """Work out the fact rows that a stored batch of slots adds or changes, and move their counts between months."""
        with self._refreshing:
            known = self._version()
            arrived = self.spark.read.schema(APPOINTMENTS).parquet(self._batch_folder("slots", batch_id))
            arrived = arrived.select(*APPOINTMENTS.fieldNames()).filter("appointment_id IS NOT NULL")
            redone = self._redone(arrived.select("appointment_id"), batch_id, known)
            before = self._stored("slots", APPOINTMENTS, self._ranges(redone)).filter(F.col("batch") != _batch_name(batch_id))
            raw = arrived.unionByName(before.select(*arrived.columns).join(redone, "appointment_id", "left_semi"))
            targets = self._stored("slots", APPOINTMENTS, self._ranges(raw.select("rescheduled_to_id")))
            new_rows = build_facts(
                stage_appointments(raw), stage_billing(self.spark.createDataFrame([], BILLING_LINES)),
                self.patients, self.doctors, stage_appointments(targets),
            ).withColumn(RANGE, self._range_of("appointment_id")).select(*self._log_schema.fieldNames())
            changelog.write_version(new_rows, self.fact_log, known + 1, RANGE)
            changelog.write_version(self._moved_counts(redone, known), self.month_log, known + 1)
            commit = self.spark.createDataFrame([(known + 1,)], COMMIT_SCHEMA).coalesce(1)
            changelog.write_version(commit, f"{self.root}/commits", known + 1)

    def _redone(self, arrived: DataFrame, batch_id: int, known: int) -> DataFrame:
        """The slots with fact rows in version ``known`` that the arrived ones change, as written for the next version."""
        ranges = self._ranges(arrived)
        again = self._logged(known).filter(F.col(RANGE).isin(ranges)).select("appointment_id")
        links = self._stored("links", LINKS, ranges).filter(F.col("batch") != _batch_name(batch_id))
        named = arrived.withColumnRenamed("appointment_id", "rescheduled_to_id")
        origins = links.join(named, "rescheduled_to_id", "left_semi").select("appointment_id")
        ids = again.join(arrived, "appointment_id", "left_semi").unionByName(origins).distinct()
        # Read back from its file, this short list has a known size: the joins with it needn't shuffle the history.
        changelog.write_version(ids, f"{self.root}/redone", known + 1)
        return self.spark.read.schema(SLOT_IDS).parquet(changelog.version_folder(f"{self.root}/redone", known + 1))

    def _moved_counts(self, redone: DataFrame, known: int) -> DataFrame:
        """The month counts of version ``known``, less the redone slots' rows in it, plus those just written."""
        log = self._logged(known).filter(F.col(RANGE).isin(self._ranges(redone)))
        former = changelog.newest_rows(log.join(redone, "appointment_id", "left_semi"), ["appointment_id"])
        new = self.spark.read.schema(self._log_schema).parquet(changelog.version_folder(self.fact_log, known + 1))
        gone = _month_counts(former).select(*marts.MONTH_KEYS, *[(-F.col(c)).alias(c) for c in _COUNTS])
        return (
            self._month_counts_at(known).unionByName(_month_counts(new)).unionByName(gone)
            .groupBy(*marts.MONTH_KEYS)
            .agg(*[F.sum(c).alias(c) for c in _COUNTS])
        )

    # ----------------------------------------------------- batch handlers
    def on_slots(self, batch: DataFrame, batch_id: int) -> None:
        self._store("slots", batch, batch_id)
        # Forward links are filed by the slot that they name, which may arrive later.
        links = batch.select(*LINKS.fieldNames()).filter("appointment_id IS NOT NULL AND rescheduled_to_id IS NOT NULL")
        self._store("links", links, batch_id, "rescheduled_to_id")
        self.refresh(batch_id)

    def on_billing(self, batch: DataFrame, batch_id: int) -> None:
        # Bills are always read as a whole, so they aren't filed by range.
        batch.write.mode("overwrite").parquet(self._batch_folder("billing", batch_id), compression="zstd")


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:020d}"


def _month_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*marts.MONTH_KEYS).agg(*marts.status_counts())


def monthly_rates(counts: DataFrame) -> DataFrame:
    """The monthly mart's rates from its maintained counts."""
    from attendlens.functions.expressions import percent

    return counts.withColumns(
        {
            "true_no_show_rate_pct": percent("true_no_show_count", "intended_visits"),
            "attended_rate_pct": percent("attended_count", "intended_visits"),
            "reschedule_rate_pct": percent("rescheduled_count", "total_appointments"),
            "cancellation_rate_pct": percent(
                F.col("cancelled_patient_count") + F.col("cancelled_clinic_count"), "total_appointments"
            ),
        }
    )


def start_slot_stream(store: SlotFactStore, landing_dir: str, checkpoint_dir: str) -> StreamingQuery:
    stream = store.spark.readStream.schema(APPOINTMENTS).parquet(landing_dir)
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store.on_slots).start()


def start_billing_stream(store: SlotFactStore, landing_dir: str, checkpoint_dir: str) -> StreamingQuery:
    stream = store.spark.readStream.schema(BILLING_LINES).parquet(landing_dir)
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store.on_billing).start()


SLOT_STATUS_COLUMNS = [
    "appointment_id",
    "final_status",
    "is_true_no_show",
    "is_intended_visit",
    "has_office_visit_charge",
    "total_billed",
    "billing_line_count",
]

"""Publishing marts and appending to the review ledger.

Plain Parquet has no transactions, so publishing is done in two steps:

1. every mart of a run is written in full under ``<root>/runs/<run_id>/<mart>``;
2. only after all of them (and the guarding checks) succeeded, one commit
   row naming the run is appended under ``<root>/commits``.

Readers resolve the newest committed run, so they see either the complete
previous set of marts or the complete new one, never a mix, and a failed or
interrupted run leaves the previous marts readable and unchanged. Writing is
idempotent per run id: a retried task rewrites its own files only.

The ledger is append-only: each run writes its new rows as a new folder
``<ledger>/batch=<run_id>``; nothing ever rewrites or deletes earlier batches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def new_run_id(now: dt.datetime | None = None) -> str:
    stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def mart_path(root: str, run_id: str, mart: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{mart}"


def write_mart(
    df: DataFrame, root: str, run_id: str, mart: str, partition_by: str | None = None
) -> str:
    """Write one mart of a run in full (overwrite of this run's own folder).

    With ``partition_by`` the mart is laid out in one folder per value, so
    readers prune by it. Each task writes its own rows of every value: sending
    whole rows to gather a value's rows first costs more than all else that a
    build shuffles. Hashed keys take half the space as ``zstd``.
    """
    path = mart_path(root, run_id, mart)
    if partition_by:
        df.write.mode("overwrite").partitionBy(partition_by).parquet(path, compression="zstd")
    else:
        df.write.mode("overwrite").parquet(path)
    return path


COMMITS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("marts", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """The committed run ids, newest first.

    Each commit has a higher number than those it could see, so the order
    doesn't depend on the clocks of the hosts that published.
    """
    try:
        commits = spark.read.schema(COMMITS).parquet(_commits_path(root))
    except AnalysisException:
        return []
    # One row per publish: as many as there have been daily runs.
    rows = commits.collect()
    rows.sort(key=lambda r: (r["number"] or 0, r["committed_at"], r["run_id"]), reverse=True)
    return [r["run_id"] for r in rows]


def commit_run(spark: SparkSession, root: str, run_id: str, marts: list[str]) -> None:
    """Append the commit row that makes a run's marts the current ones."""
    number = len(committed_runs(spark, root)) + 1
    row = spark.createDataFrame([(run_id, ",".join(marts), number)], T.StructType(COMMITS.fields[:3]))
    row.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_commits_path(root))


def current_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run id, or None before the first commit."""
    return next(iter(committed_runs(spark, root)), None)


def superseded_folders(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Folders of committed runs older than the ``keep`` newest ones, for the storage's own clean-up.

    Each daily run writes its marts anew, so without a clean-up a published
    table grows by its whole size a day. Nothing is deleted here. Keep at least
    two runs: readers that started before the last commit still read the one
    before it.
    """
    if keep < 1:
        raise ValueError("the current run must be kept")
    return [f"{root.rstrip('/')}/runs/{run_id}" for run_id in committed_runs(spark, root)[keep:]]


def read_mart(spark: SparkSession, root: str, mart: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the published (newest committed) version of a mart.

    Pass the mart's ``schema`` for marts written with ``partition_by`` (the
    slot fact, by month) to keep the partition column's declared type.
    """
    run_id = current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed marts under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(mart_path(root, run_id, mart))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a frame under a session view name (staging relations)."""
    df.createOrReplaceTempView(name)
    return df


def read_ledger(spark: SparkSession, ledger_root: str, schema: T.StructType) -> DataFrame:
    """All ledger rows appended so far (empty with the schema before the first)."""
    try:
        return spark.read.schema(schema).parquet(ledger_root).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_ledger_batch(rows: DataFrame, ledger_root: str, batch_id: str) -> str:
    """Write one batch of new ledger rows into its own folder; earlier batches are untouched."""
    path = f"{ledger_root.rstrip('/')}/batch={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return path

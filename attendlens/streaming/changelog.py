"""An upsert log on plain Parquet for streaming outputs.

Each micro-batch writes the rows it changed into its own folder
``<output>/version=<v>`` where ``v`` increases with every batch; writing the
same batch again (a replay after a restart) overwrites that folder with the
same rows, so the sink is exactly-once together with the query checkpoint.
The current table is, per key, the rows of the newest version that wrote the
key; finding it is one aggregation over the log, so no task holds more than
one key's versions at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

VERSION = "version"


def version_folder(output_dir: str, version: int) -> str:
    return f"{output_dir.rstrip('/')}/{VERSION}={version:020d}"


def write_version(rows: DataFrame, output_dir: str, version: int, partition_by: str | None = None) -> None:
    """Write one version of changed rows (idempotent for the same version)."""
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(
        version_folder(output_dir, version), compression="zstd"
    )


def read_log(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """All logged rows with their version (empty before the first batch)."""
    full = T.StructType(list(schema.fields) + [T.StructField(VERSION, T.LongType())])
    try:
        return spark.read.schema(full).parquet(output_dir)
    except AnalysisException:
        return spark.createDataFrame([], full)


def current(
    spark: SparkSession,
    output_dir: str,
    schema: T.StructType,
    keys: list[str],
    only: DataFrame | None = None,
) -> DataFrame:
    """Per key, the rows of the newest version that wrote it.

    A version may hold several rows for one key (a slot repeated in its feed);
    all of them are kept. Keys compare NULL-safely. ``only`` (a frame of key
    values) restricts the lookup to those keys before any aggregation, so a
    micro-batch touching a few keys does not regroup the whole log.
    """
    log = read_log(spark, output_dir, schema)
    if only is not None:
        log = log.join(only.select(*keys).distinct(), keys, "left_semi")
    return newest_rows(log, keys).select(*schema.fieldNames())


def newest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the rows of ``log`` with the newest version."""
    newest = log.groupBy(*keys).agg(F.max(VERSION).alias("_newest"))
    cond = None
    for k in keys:
        term = log[k].eqNullSafe(newest[k])
        cond = term if cond is None else cond & term
    cond = cond & (log[VERSION] == newest["_newest"])
    return log.join(newest, cond, "left_semi")

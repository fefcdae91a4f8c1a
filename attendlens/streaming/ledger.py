"""Take reviewer decisions into the confirmed ledger as they are entered.

Decisions stream in entry order. Each micro-batch keeps the valid decisions
on queued slots, drops slots the ledger already holds, picks the earliest
decision per remaining slot and writes them as the batch's own ledger folder
``batch=stream-<batch id>``. A replayed batch excludes its own folder when it
looks up the ledger, recomputes the same rows and overwrites that folder, so
a restart never appends a slot twice and existing rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attendlens.operators import review
from attendlens.session import ensure_checkpoint_dir
from attendlens.sources.feeds import CONFIRMED_LEDGER, REVIEW_DECISIONS
from attendlens.sources.sinks import read_ledger

BATCH_PREFIX = "stream-"


def ledger_rows(spark: SparkSession, ledger_root: str) -> DataFrame:
    return read_ledger(spark, ledger_root, CONFIRMED_LEDGER)


def start_ledger_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    ledger_root: str,
    queued_ids: DataFrame,
) -> StreamingQuery:
    """Start appending decisions landing in ``landing_dir`` to the ledger folder.

    ``queued_ids`` holds the ``appointment_id`` of every slot in the review
    queue; it is computed once, before the stream starts. The ledger folder
    need not exist yet.
    """
    ensure_checkpoint_dir(spark)
    queued = queued_ids.select("appointment_id").distinct().checkpoint(eager=True)
    with_batch = T.StructType([*CONFIRMED_LEDGER.fields, T.StructField("batch", T.StringType())])

    def append(batch: DataFrame, batch_id: int) -> None:
        own = f"{BATCH_PREFIX}{batch_id:020d}"
        existing = read_ledger(spark, ledger_root, with_batch).filter(F.col("batch") != own).select("appointment_id")
        as_of = batch.agg(F.max("confirmed_at")).first()[0]
        if as_of is None:
            return
        chosen = review.choose_decisions(batch, queued, as_of)
        additions = review.ledger_additions(chosen, existing, as_of).withColumn(
            "appended_at", F.localtimestamp()
        )
        additions.write.mode("overwrite").parquet(f"{ledger_root.rstrip('/')}/batch={own}")

    stream = spark.readStream.schema(REVIEW_DECISIONS).parquet(landing_dir)
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append).start()

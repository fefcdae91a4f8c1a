"""The append-only confirmed ledger.

The ledger lives in a folder of batches (``<ledger_root>/batch=<id>``). A run
picks the earliest valid decision per queued slot, drops slots the ledger
already holds, and writes the rest as a new batch under a fresh id; earlier
batches are never rewritten or deleted. A run that stops after its batch was
written is harmless: the next run finds those slots in the ledger and adds
nothing for them, so no slot is appended twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from attendlens.operators import review
from attendlens.plans.feeds import DEFAULT_AS_OF, StagedFeeds
from attendlens.sources import sinks
from attendlens.sources.feeds import CONFIRMED_LEDGER, conform


class LedgerShrunk(RuntimeError):
    """The ledger holds fewer rows after a run than before it."""


def read_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    return sinks.read_ledger(spark, ledger_root, CONFIRMED_LEDGER)


def seed_ledger(existing: DataFrame, ledger_root: str, batch_id: str = "seed") -> str:
    """Store an existing ledger table as the first batch of a ledger folder."""
    return sinks.append_ledger_batch(conform(existing, CONFIRMED_LEDGER, "confirmed_ledger"), ledger_root, batch_id)


def append_decisions(
    spark: SparkSession,
    feed_root: str,
    ledger_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append this run's new decisions to the ledger and return the appended rows."""
    feeds = StagedFeeds(spark, feed_root)
    return append_for_queue(review.review_queue(feeds.queue_facts, as_of), feeds.decisions, ledger_root, as_of)


def append_for_queue(queue: DataFrame, decisions: DataFrame, ledger_root: str, as_of: dt.datetime) -> DataFrame:
    """Append the decisions on queued slots that the ledger lacks; returns the appended rows."""
    spark = queue.sparkSession
    ledger = read_ledger(spark, ledger_root)
    additions = review.ledger_additions(review.choose_decisions(decisions, queue, as_of), ledger, as_of)
    previous_rows = ledger.count()
    path = sinks.append_ledger_batch(additions, ledger_root, sinks.new_run_id(as_of))
    if read_ledger(spark, ledger_root).count() < previous_rows:
        raise LedgerShrunk(f"ledger under {ledger_root} holds fewer rows than before this run")
    return spark.read.schema(CONFIRMED_LEDGER).parquet(path)

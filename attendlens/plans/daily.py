"""One daily run of the attendance build, in the order the run book sets.

1. Freshness: every feed's newest timestamp against its limits; stale
   appointments stop the run before anything is written.
2. Quarantine: each slot keeps the row loaded last. Slots without one clear
   row or a known patient are set apart, with the reason.
3. Ledger: the day's reviewer decisions on queued slots are appended; the run
   fails if the ledger would hold fewer rows than before.
4. Build and guarded publish: the fact is corrected with the ledger, and the
   marts made of it are committed only if no error-level check fails.
5. Queue growth: the new queue is compared with the previously published
   one and an alert row is raised when it grew by more than the limit.

Only counts and statuses reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.functions import policy as P
from attendlens.operators import checks, quarantine, review, roster, staging
from attendlens.operators.facts import SURROGATE_KEY, fact_appointments
from attendlens.plans import ledger as ledger_writer
from attendlens.plans import publish
from attendlens.plans.feeds import DEFAULT_AS_OF, StagedFeeds
from attendlens.session import workspace
from attendlens.sources import sinks

QUARANTINE = "quarantined_slots"


class DailyRun(NamedTuple):
    """``fact``: the corrected fact, one row per slot; None if the run stopped. ``report``: a row per step."""

    fact: DataFrame | None
    report: DataFrame


class TrustedFeeds(StagedFeeds):
    """Staged feeds with one row per slot, patient and provider."""

    def __init__(self, spark: SparkSession, root: str, slots: DataFrame, policy: P.Policy):
        super().__init__(spark, root, policy=policy)
        self.slots = slots

    @cached_property
    def appointments(self) -> DataFrame:
        return staging.stage_appointments(self.slots)

    @cached_property
    def patients(self) -> DataFrame:
        return roster.patient_roster_dedup(super().patients).drop("versions")

    @cached_property
    def doctors(self) -> DataFrame:
        return roster.latest_provider_records(super().doctors)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def daily_run(
    spark: SparkSession,
    feed_root: str,
    publish_root: str,
    ledger_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    warn_only: frozenset[str] | set[str] = frozenset(),
    policy: P.Policy = P.DEFAULT_POLICY,
    own_checks: Sequence[checks.TableCheck] = (),
) -> DailyRun:
    """Run the steps above.

    The fact returned is the same whether or not it was published, and a
    second run over the enlarged ledger returns it again. Quarantined rows
    are published as ``quarantined_slots`` under ``<publish_root>/quarantined_slots``.
    """
    steps: list[tuple[str, str, str]] = []

    def report() -> DataFrame:
        rows = spark.createDataFrame(steps, "step string, status string, detail string")
        return rows.withColumn("run_at", F.lit(as_of).cast("timestamp_ntz"))

    raw = StagedFeeds(spark, feed_root, policy=policy)
    frames = {name: raw.raw(name) for name in ("appointments", "billing_lines", "patients", "doctors")}
    fresh = {r["feed"]: r["status"] for r in checks.feed_freshness(frames, as_of, policy.freshness).collect()}
    worst = next((s for s in ("error", "warn") if s in fresh.values()), "pass")
    steps.append(("freshness", worst, ", ".join(f"{feed}={status}" for feed, status in fresh.items())))
    if fresh["appointments"] == "error":
        return DailyRun(None, report())

    folder = workspace(spark, "daily_run")
    judged = _written(quarantine.latest_slots(frames["appointments"], frames["patients"]), f"{folder}/slots")
    apart = judged.filter("reason IS NOT NULL").select("appointment_id", "reason")
    quarantined = publish.replace_table(
        frames["appointments"].join(apart, "appointment_id"), QUARANTINE, f"{publish_root}/{QUARANTINE}"
    )
    steps.append(("quarantine", "written", f"{quarantined.count()} rows of {apart.count()} slots"))

    feeds = TrustedFeeds(spark, feed_root, judged.filter("reason IS NULL").drop("reason"), policy)
    # Hashed keys are nearly half of the stored fact, and quickly made again.
    facts = _written(feeds.facts.drop("appointment_sk"), f"{folder}/facts")
    facts = facts.withColumn("appointment_sk", F.expr(SURROGATE_KEY))
    queue = review.review_queue(facts, as_of)
    before = ledger_writer.read_ledger(spark, ledger_root).count()
    appended = ledger_writer.append_for_queue(queue, feeds.decisions, ledger_root, as_of).count()
    steps.append(("ledger", "appended", f"{appended} rows appended to {before}"))

    ledger = ledger_writer.read_ledger(spark, ledger_root)
    resolved = review.confirmed_reviews(queue, review.earliest_per_slot(ledger))
    previous_run = sinks.current_run(spark, publish_root)
    previous_queue = sinks.read_mart(spark, publish_root, "review_queue") if previous_run else None
    run_id = sinks.new_run_id()
    fact, paths = publish.write_run(
        review.corrected_stored_fact(fact_appointments(facts), ledger), publish_root, run_id,
        lambda fact: {**publish.derived_marts(fact, as_of), "confirmed_reviews": resolved},
    )
    published, found = publish.commit_if_checks_pass(feeds, fact, paths, publish_root, run_id, warn_only, own_checks)
    failed = [r["test_name"] for r in found.filter("failing_rows > 0 AND severity = 'error'").collect()]
    steps.append(("publish", "published" if published else "blocked", ", ".join(failed) or "all assertions passed"))

    if published and previous_queue is not None:
        current_queue = sinks.read_mart(spark, publish_root, "review_queue")
        growth = checks.check_queue_growth(previous_queue, current_queue, policy.queue_growth_limit).first()
        steps.append(
            ("queue_growth", "alert" if growth.tripped else "pass", f"{growth.previous_rows} -> {growth.current_rows}")
        )
    return DailyRun(fact, report())

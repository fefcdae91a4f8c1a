"""Reading and staging the feeds of one run.

``StagedFeeds`` reads each raw feed at most once per job and stages it; the
frames it returns are lazy, so Catalyst still prunes columns and pushes
filters into the Parquet scans of whatever a job finally selects.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from attendlens.functions import policy as P
from attendlens.operators import staging
from attendlens.operators.facts import build_facts, fact_appointments
from attendlens.sources.feeds import read_feed

# The daily run after the last load of the feeds: loads land at 05:00 and the
# build runs at 06:00.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 6, 0, 0)


class StagedFeeds:
    """Lazily read and staged feeds under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        loaded_before: dt.datetime | None = None,
        policy: P.Policy = P.DEFAULT_POLICY,
    ):
        self.spark = spark
        self.root = root
        self.loaded_before = loaded_before
        self.policy = policy

    def raw(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name, self.loaded_before)

    @cached_property
    def patients(self) -> DataFrame:
        return staging.stage_patients(self.raw("patients"), self.policy.age_reference_year)

    @cached_property
    def doctors(self) -> DataFrame:
        return staging.stage_doctors(self.raw("doctors"))

    @cached_property
    def appointments(self) -> DataFrame:
        return staging.stage_appointments(self.raw("appointments"))

    @cached_property
    def billing(self) -> DataFrame:
        return staging.stage_billing(self.raw("billing_lines"))

    @cached_property
    def decisions(self) -> DataFrame:
        return self.raw("review_decisions")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.raw("confirmed_ledger")

    @cached_property
    def facts(self) -> DataFrame:
        """The wide slot-grain fact (published columns plus review context)."""
        return build_facts(self.appointments, self.billing, self.patients, self.doctors)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_appointments(self.facts)

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the staged feeds and the fact as session views for SQL users.

        The views are lazy: a query over them reads the current feed files.
        """
        from attendlens.sources.sinks import publish_view

        staged = {
            "stage_patients": self.patients,
            "stage_doctors": self.doctors,
            "stage_appointments": self.appointments,
            "stage_billing": self.billing,
            "fact_appointments": self.fact,
        }
        names = []
        for name, df in staged.items():
            publish_view(df, f"{prefix}{name}")
            names.append(f"{prefix}{name}")
        return names

    @cached_property
    def queue_facts(self) -> DataFrame:
        """Wide fact rows of the slots that can end flagged, for the review queue.

        A slot is flagged only when its canonical status is flagged_dq, or
        rescheduled without a validated link. Filtering on that before the
        billing, patient and provider joins keeps those joins to the few
        candidate slots; reschedule targets still come from every slot.
        """
        candidates = self.appointments.filter("canonical_status IN ('flagged_dq', 'rescheduled')")
        return build_facts(candidates, self.billing, self.patients, self.doctors, targets_from=self.appointments)

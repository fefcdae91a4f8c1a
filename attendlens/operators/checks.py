"""Data-quality checks.

A check returns the rows that break its rule; no rows means it passes. Only
counts ever reach the Spark driver: the report of ``data_assertions`` is one
small row per check, computed on the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.functions import policy as P
from attendlens.functions.expressions import hours_between


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...] | list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``key``."""
    parents = parent.select(F.col(key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")


def check_origins_not_intended(fact: DataFrame) -> DataFrame:
    """Confirmed reschedule origins counted as intended visits."""
    return fact.filter(
        F.col("is_confirmed_reschedule_origin") & F.col("is_intended_visit")
    ).select("appointment_id", "final_status")


def check_no_show_unlinked(fact: DataFrame) -> DataFrame:
    """True no-shows that carry a forward reschedule link."""
    return fact.filter(F.col("is_true_no_show") & F.col("rescheduled_to_id").isNotNull()).select(
        "appointment_id", "rescheduled_to_id"
    )


def check_queue_ties_out(bridge: DataFrame, queue: DataFrame) -> DataFrame:
    """One row when the bridge's flagged count differs from the queue size.

    Both sides are counted first, so an empty queue against a non-zero bridge
    count is reported.
    """
    bridge_count = bridge.agg(F.sum("flagged_dq_count").cast(T.LongType()).alias("bridge_count"))
    actual = queue.agg(F.count("appointment_id").alias("actual_count"))
    return (
        bridge_count.crossJoin(actual)
        .select(
            F.coalesce("bridge_count", F.lit(0).cast(T.LongType())).alias("bridge_count"),
            "actual_count",
        )
        .withColumn("discrepancy", F.abs(F.col("bridge_count") - F.col("actual_count")))
        .filter(F.col("discrepancy") > 0)
    )


def check_ledger_not_shrunk(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Ids the current ledger lost against the previous one, with both row counts."""
    counts = previous.agg(F.count(F.lit(1)).alias("previous_rows")).crossJoin(
        current.agg(F.count(F.lit(1)).alias("current_rows"))
    )
    lost = previous.select("appointment_id").distinct().join(
        current.select("appointment_id"), "appointment_id", "left_anti"
    )
    return lost.crossJoin(F.broadcast(counts))


def check_queue_growth(previous: DataFrame, current: DataFrame, limit: int = P.QUEUE_GROWTH_LIMIT) -> DataFrame:
    """One row: previous and current queue sizes, growth and whether it tripped."""
    return (
        previous.agg(F.count(F.lit(1)).alias("previous_rows"))
        .crossJoin(current.agg(F.count(F.lit(1)).alias("current_rows")))
        .withColumn("growth", F.col("current_rows") - F.col("previous_rows"))
        .withColumn("tripped", F.col("growth") > F.lit(limit))
    )


def check_population_ties_out(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: raw slot count, fact rows and the sum of the seven status counts."""
    raw_count = raw.agg(F.count(F.lit(1)).alias("raw_count"))
    fact_counts = fact.agg(
        F.count(F.lit(1)).alias("fact_count"),
        F.count_if(F.col("final_status").isin(*P.CANONICAL_STATUSES)).cast(T.LongType()).alias("status_sum"),
    )
    return raw_count.crossJoin(fact_counts).withColumn(
        "ties_out",
        (F.col("raw_count") == F.col("fact_count")) & (F.col("fact_count") == F.col("status_sum")),
    )


def feed_freshness(
    feeds: dict[str, DataFrame],
    as_of: dt.datetime,
    rules: tuple[P.FreshnessRule, ...] = P.FRESHNESS_RULES,
) -> DataFrame:
    """One row per feed: newest timestamp, its age at ``as_of`` and pass, warn or error.

    A limit trips when the age is strictly greater. A feed with no non-NULL
    timestamp is an error.
    """
    as_of_col = F.lit(as_of).cast(T.TimestampNTZType())
    rows = []
    for rule in rules:
        newest = feeds[rule.feed].agg(F.max(rule.column).alias("newest_at"))
        age = hours_between(F.col("newest_at"), as_of_col)
        status = F.when(F.col("newest_at").isNull(), "error")
        if rule.error_after is not None:
            status = status.when(age > F.lit(rule.error_after.total_seconds() / 3600.0), "error")
        if rule.warn_after is not None:
            status = status.when(age > F.lit(rule.warn_after.total_seconds() / 3600.0), "warn")
        rows.append(
            newest.select(
                F.lit(rule.feed).alias("feed"),
                F.lit(rule.column).alias("loaded_at_field"),
                F.col("newest_at").cast(T.TimestampNTZType()).alias("newest_at"),
                age.alias("age_hours"),
                status.otherwise("pass").alias("status"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


@dataclass(frozen=True)
class TableCheck:
    """A named rule over any tables: ``failing`` takes them by name and returns the rows that break it.

    ``table`` names the table that the rule guards, where tables are published one by one.
    """

    name: str
    failing: Callable[[Mapping[str, DataFrame]], DataFrame]
    severity: str = "error"
    table: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in ("error", "warn"):
            raise ValueError(f"severity of {self.name} must be error or warn, not {self.severity}")


def run_checks(tables: Mapping[str, DataFrame], table_checks: Sequence[TableCheck]) -> DataFrame:
    """One report row per check: ``test_name``, ``failing_rows`` and ``severity``."""
    if not table_checks:
        raise ValueError("no checks to run")
    rows = [
        check.failing(tables).agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(check.name).alias("test_name"), "failing_rows", F.lit(check.severity).alias("severity")
        )
        for check in table_checks
    ]
    return reduce(DataFrame.unionByName, rows)


def failing_counts(tables: Mapping[str, DataFrame], table_checks: Sequence[TableCheck]) -> list[int]:
    """How many rows break each check, in the checks' order; checks may share a name."""
    if not table_checks:
        return []
    numbered = [
        check.failing(tables).agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(i).alias("i"), "failing_rows")
        for i, check in enumerate(table_checks)
    ]
    return [r["failing_rows"] for r in sorted(reduce(DataFrame.unionByName, numbered).collect())]


#: Rules for the feeds that clinics and reviewers key by hand.
FEED_CHECKS = (
    TableCheck(
        "ledger_slot_unique", lambda t: check_unique(t["confirmed_ledger"], "appointment_id"), "error", "confirmed_ledger"
    ),
    TableCheck(
        "ledger_times_ordered", lambda t: t["confirmed_ledger"].filter("confirmed_at > appended_at"), "error",
        "confirmed_ledger",
    ),
    TableCheck(
        "billing_slot_known",
        lambda t: check_relationship(t["billing_lines"], "appointment_id", t["appointments"], "appointment_id"),
        "warn", "billing_lines",
    ),
    TableCheck(
        "billing_amount_set", lambda t: check_not_null(t["billing_lines"], "billed_amount"), "warn", "billing_lines"
    ),
    TableCheck(
        "decision_slot_known",
        lambda t: check_relationship(t["review_decisions"], "appointment_id", t["appointments"], "appointment_id"),
        "error", "review_decisions",
    ),
    TableCheck(
        "decision_status_set", lambda t: check_not_null(t["review_decisions"], "confirmed_status"), "warn",
        "review_decisions",
    ),
)


def _duplicates(df: DataFrame, column: str, name: str) -> DataFrame:
    return check_unique(df, column).agg(F.count(F.lit(1)).alias(name))


ASSERTIONS = (
    "patients_id_unique",
    "patients_id_not_null",
    "doctors_id_unique",
    "doctors_id_not_null",
    "fact_id_unique",
    "fact_id_not_null",
    "fact_patient_not_null",
    "fact_patient_has_parent",
    "fact_status_not_null",
    "fact_status_accepted",
    "queue_id_not_null",
    "engagement_id_unique",
    "engagement_id_not_null",
    "origins_not_intended",
    "no_show_unlinked",
    "queue_ties_out",
)


def data_assertions(
    patients: DataFrame,
    doctors: DataFrame,
    fact: DataFrame,
    queue: DataFrame,
    engagement: DataFrame,
    bridge: DataFrame,
    severity: str = "error",
    warn_only: frozenset[str] | set[str] = frozenset(),
) -> DataFrame:
    """The sixteen assertions over the built tables, one report row each.

    Each table is scanned once for all of its row-level rules (one fused
    aggregation), plus once per uniqueness rule; the one-row results are
    combined and unpivoted, so only sixteen numbers ever leave the executors.
    Assertions named in ``warn_only`` are reported with severity 'warn'. In a
    fact that marks human-confirmed rows, the two rules on how a keyed status
    and its link go together pass over those: there, a reviewer decided.
    """
    keyed = "NOT is_human_confirmed" if "is_human_confirmed" in fact.columns else "true"
    accepted = ", ".join(f"'{v}'" for v in P.CANONICAL_STATUSES)
    fact_rules = fact.agg(
        F.expr("count_if(appointment_id IS NULL) AS fact_id_not_null"),
        F.expr("count_if(patient_id IS NULL) AS fact_patient_not_null"),
        F.expr("count_if(final_status IS NULL) AS fact_status_not_null"),
        F.expr(f"count_if(final_status IS NOT NULL AND final_status NOT IN ({accepted})) AS fact_status_accepted"),
        F.expr(f"count_if({keyed} AND is_confirmed_reschedule_origin AND is_intended_visit) AS origins_not_intended"),
        F.expr(f"count_if({keyed} AND is_true_no_show AND rescheduled_to_id IS NOT NULL) AS no_show_unlinked"),
    )
    parts = [
        _duplicates(patients, "patient_id", "patients_id_unique"),
        patients.agg(F.expr("count_if(patient_id IS NULL) AS patients_id_not_null")),
        _duplicates(doctors, "doctor_id", "doctors_id_unique"),
        doctors.agg(F.expr("count_if(doctor_id IS NULL) AS doctors_id_not_null")),
        _duplicates(fact, "appointment_id", "fact_id_unique"),
        fact_rules,
        check_relationship(fact, "patient_id", patients, "patient_id").agg(
            F.count(F.lit(1)).alias("fact_patient_has_parent")
        ),
        queue.agg(
            F.expr("count_if(appointment_id IS NULL) AS queue_id_not_null"),
            F.expr("count(appointment_id) AS _queue_rows"),
        ),
        _duplicates(engagement, "patient_id", "engagement_id_unique"),
        engagement.agg(F.expr("count_if(patient_id IS NULL) AS engagement_id_not_null")),
        bridge.agg(F.expr("coalesce(sum(flagged_dq_count), 0) AS _bridge_flagged")),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.crossJoin(part)
    combined = combined.withColumn(
        "queue_ties_out", F.expr("CASE WHEN abs(_bridge_flagged - _queue_rows) > 0 THEN 1 ELSE 0 END")
    )
    pairs = ", ".join(f"'{name}', CAST({name} AS BIGINT)" for name in ASSERTIONS)
    severity_of = F.when(F.col("test_name").isin(*sorted(warn_only)), F.lit("warn")) if warn_only else None
    report = combined.select(F.expr(f"stack({len(ASSERTIONS)}, {pairs}) AS (test_name, failing_rows)"))
    return report.withColumn(
        "severity", severity_of.otherwise(F.lit(severity)) if severity_of is not None else F.lit(severity)
    )

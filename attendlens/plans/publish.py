"""The daily build: compute the slot facts once, publish six marts atomically.

``build_marts`` computes the slot fact once and writes it as the run's first
mart (cutting lineage, so a lost executor recomputes from that table rather
than from the raw feeds), derives the other marts from the written fact,
writes each mart in full under the run's folder, and commits the run last. Readers only ever see
committed runs, so a failure part-way leaves the previous marts in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.operators import checks, marts, review
from attendlens.operators.facts import FACT_COLUMNS, fact_appointments
from attendlens.plans.feeds import DEFAULT_AS_OF, StagedFeeds
from attendlens.session import publish_folder, workspace
from attendlens.sources import sinks

MART_NAMES = (
    "fact_appointments",
    "no_show_by_month",
    "patient_engagement",
    "review_queue",
    "confirmed_reviews",
    "reconciliation_bridge",
)


def derived_marts(fact: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The five marts derived from the slot fact, as lazy frames."""
    queue = review.review_queue(fact, as_of)
    return {
        "no_show_by_month": marts.no_show_by_month(fact),
        "patient_engagement": marts.patient_engagement(fact),
        "review_queue": queue,
        "confirmed_reviews": review.reviewed_rows(queue),
        "reconciliation_bridge": marts.reconciliation_bridge(fact),
    }


def build_mart_frames(facts: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The six marts as lazy frames over one (materialised) slot fact."""
    fact = fact_appointments(facts)
    return {"fact_appointments": fact, **derived_marts(fact, as_of)}


def write_run(
    fact: DataFrame, publish_root: str, run_id: str, derive: Callable[[DataFrame], dict[str, DataFrame]]
) -> tuple[DataFrame, dict[str, str]]:
    """Write the slot fact and the marts that ``derive`` makes of it, without committing them.

    Returns the written fact and every mart's path.
    """
    # The slot fact is computed once and written as the run's first mart; the
    # other five marts are derived from that written table.
    fact_path = sinks.write_mart(fact, publish_root, run_id, "fact_appointments", "appointment_month")
    # Read back with the fact's own schema, so the month folders come back as
    # TIMESTAMP_NTZ rather than an inferred zoned timestamp.
    fact = fact.sparkSession.read.schema(fact.schema).parquet(fact_path).select(*fact.columns)
    frames = derive(fact)
    # The five writes are independent jobs over the same table; running them
    # from a small thread pool overlaps their scheduling and commit work.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(sinks.write_mart, frame, publish_root, run_id, name) for name, frame in frames.items()}
        paths = {"fact_appointments": fact_path, **{name: future.result() for name, future in futures.items()}}
    return fact, paths


def _row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart"), F.col("row_count").cast(T.LongType())
        )
        for name, path in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def replace_table(df: DataFrame, name: str, publish_root: str | None = None) -> DataFrame:
    """Publish ``df`` as the whole of table ``name`` and return it as written.

    Readers see the version before until all is written; ``sinks.read_mart``
    finds the new one under ``publish_root``, by default
    ``session.publish_folder(spark, name)``.
    """
    spark = df.sparkSession
    publish_root = publish_root or publish_folder(spark, name)
    run_id = sinks.new_run_id()
    path = sinks.write_mart(df, publish_root, run_id, name)
    sinks.commit_run(spark, publish_root, run_id, [name])
    return spark.read.schema(df.schema).parquet(path)


def build_marts(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    publish_root: str | None = None,
) -> DataFrame:
    """Build and publish the six marts; return the rows each published mart holds.

    The marts replace those of the run before; ``sinks.read_mart`` finds them
    under ``publish_root``, by default ``session.publish_folder(spark, "marts")``.
    """
    publish_root = publish_root or publish_folder(spark, "marts")
    run_id = sinks.new_run_id()
    _, paths = write_run(StagedFeeds(spark, root).fact, publish_root, run_id, lambda fact: derived_marts(fact, as_of))
    sinks.commit_run(spark, publish_root, run_id, list(paths))
    return _row_counts(spark, paths)


def data_tests(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sixteen data assertions over the built tables, one report row each.

    The slot facts are written once, in the shared working folder, and every
    assertion reads the columns it needs from there.
    """
    feeds = StagedFeeds(spark, root)
    path = workspace(spark, "checked_facts")
    feeds.facts.write.parquet(path)
    facts = spark.read.schema(feeds.facts.schema).parquet(path)
    frames = build_mart_frames(facts, as_of)
    return checks.data_assertions(
        feeds.patients,
        feeds.doctors,
        frames["fact_appointments"],
        frames["review_queue"],
        frames["patient_engagement"],
        frames["reconciliation_bridge"],
    )


def publish_if_checks_pass(
    spark: SparkSession,
    root: str,
    publish_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    warn_only: frozenset[str] | set[str] = frozenset(),
    own_checks: Sequence[checks.TableCheck] = (),
) -> tuple[bool, DataFrame]:
    """Build a run, check it, and commit only if no error-level assertion fails.

    ``own_checks`` run beside the standard assertions, over the six marts and
    the staged ``patients`` and ``doctors`` by name.
    Returns whether the run was published and the assertion report. The
    assertions read the run's written tables, so what is checked is exactly
    what would be published.
    """
    feeds = StagedFeeds(spark, root)
    run_id = sinks.new_run_id()
    fact, paths = write_run(feeds.fact, publish_root, run_id, lambda fact: derived_marts(fact, as_of))
    return commit_if_checks_pass(feeds, fact, paths, publish_root, run_id, warn_only, own_checks)


def commit_if_checks_pass(
    feeds: StagedFeeds,
    fact: DataFrame,
    paths: dict[str, str],
    publish_root: str,
    run_id: str,
    warn_only: frozenset[str] | set[str] = frozenset(),
    own_checks: Sequence[checks.TableCheck] = (),
) -> tuple[bool, DataFrame]:
    """Check what ``write_run`` wrote; make it current only if no error-level check fails."""
    spark = feeds.spark
    written = {name: spark.read.parquet(path) for name, path in paths.items() if name != "fact_appointments"}
    written["fact_appointments"] = fact
    report = checks.data_assertions(
        feeds.patients,
        feeds.doctors,
        written["fact_appointments"],
        written["review_queue"],
        written["patient_engagement"],
        written["reconciliation_bridge"],
        warn_only=warn_only,
    )
    if own_checks:
        tables = {**written, "patients": feeds.patients, "doctors": feeds.doctors}
        report = report.unionByName(checks.run_checks(tables, own_checks))
    failing = report.filter((F.col("severity") == "error") & (F.col("failing_rows") > 0)).limit(1).count()
    if failing:
        return False, report
    sinks.commit_run(spark, publish_root, run_id, list(paths))
    return True, report


def publish_checked_tables(
    tables: Mapping[str, DataFrame],
    table_checks: Sequence[checks.TableCheck],
    lookups: Mapping[str, DataFrame] | None = None,
    publish_root: str | None = None,
) -> DataFrame:
    """Publish each of ``tables`` unless one of its own error-level checks fails.

    Checks may also read ``lookups``, which aren't published. Each table is
    written in full and checked as written; if it passes, it replaces its
    version before, else readers keep that one. ``sinks.read_mart`` finds it
    under ``<publish_root>/<name>``, by default ``session.publish_folder(spark, name)``.
    Returns a row per check with its outcome: pass, or its severity.
    """
    if unknown := {c.table for c in table_checks} - set(tables):
        raise ValueError(f"checks guard tables that are not published: {unknown}")
    spark = next(iter(tables.values())).sparkSession
    roots = {name: f"{publish_root}/{name}" if publish_root else publish_folder(spark, name) for name in tables}
    run_id = sinks.new_run_id()
    written = {
        name: spark.read.schema(df.schema).parquet(sinks.write_mart(df, roots[name], run_id, name))
        for name, df in tables.items()
    }
    failing = checks.failing_counts({**(lookups or {}), **written}, table_checks)
    blocked = {c.table for c, n in zip(table_checks, failing) if c.severity == "error" and n}
    for name in tables:
        if name not in blocked:
            sinks.commit_run(spark, roots[name], run_id, [name])
    return spark.createDataFrame(
        [
            (c.name, c.table, c.severity, n, c.severity if n else "pass", c.table not in blocked)
            for c, n in zip(table_checks, failing)
        ],
        "check_name string, table_name string, severity string, failing_rows long, outcome string, is_published boolean",
    )


def run_checks_publish_guard(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Show the publish guard at work on the given feeds.

    A first build is published unconditionally; a second build is then
    offered to the guard. Returns one row per mart with the rows readers see
    before and after the guarded attempt, whether the attempt was published,
    and how many error-level assertions failed. When an assertion fails the
    readers' marts are unchanged.
    """
    publish_root = workspace(spark, "guarded_marts")
    build_marts(spark, root, as_of, publish_root)
    before = {m: sinks.read_mart(spark, publish_root, m).count() for m in MART_NAMES}
    before_run = sinks.current_run(spark, publish_root)
    published, report = publish_if_checks_pass(spark, root, publish_root, as_of)
    failed = report.filter((F.col("severity") == "error") & (F.col("failing_rows") > 0)).count()
    after_run = sinks.current_run(spark, publish_root)
    rows = [
        (
            m,
            before[m],
            sinks.read_mart(spark, publish_root, m).count(),
            published,
            (after_run == before_run) != published,
            failed,
        )
        for m in MART_NAMES
    ]
    schema = T.StructType(
        [
            T.StructField("mart", T.StringType()),
            T.StructField("rows_before", T.LongType()),
            T.StructField("rows_after", T.LongType()),
            T.StructField("published", T.BooleanType()),
            T.StructField("readers_consistent", T.BooleanType()),
            T.StructField("failed_error_checks", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)

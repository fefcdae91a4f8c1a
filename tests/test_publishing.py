"""Published tables: order, checks that share a name, superseded versions, and what drawing a sample leaves alone."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from attendlens.operators import checks
from attendlens.plans import jobs
from attendlens.plans.publish import publish_checked_tables, replace_table
from attendlens.session import publish_folder
from attendlens.sources import sinks


def test_the_monthly_mart_comes_back_in_order_from_several_files(spark, sf0001):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mart = jobs.no_show_by_month(spark, sf0001)
        assert len(mart.inputFiles()) > 1
        keys = [(r.appointment_month is None, r.appointment_month or dt.datetime.min, r.location is None, r.location or "") for r in mart.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert keys == sorted(keys)


@pytest.mark.parametrize("order", [1, -1])
def test_checks_of_one_name_guard_their_own_tables(spark, scratch_dir, order):
    tables = {"a": spark.createDataFrame([(1,)], "k long"), "b": spark.createDataFrame([(None,), (None,)], "k long")}
    own = [checks.TableCheck("k_set", lambda t, n=name: checks.check_not_null(t[n], "k"), "error", name) for name in tables]
    rows = {tuple(r) for r in publish_checked_tables(tables, own[::order], publish_root=scratch_dir).collect()}
    assert rows == {("k_set", "a", "error", 0, "pass", True), ("k_set", "b", "error", 2, "error", False)}
    assert sinks.current_run(spark, f"{scratch_dir}/a") and not sinks.current_run(spark, f"{scratch_dir}/b")


def test_superseded_versions_are_named_and_the_newest_commit_counts(spark, scratch_dir):
    for n in range(4):
        replace_table(spark.range(n + 1), "t", scratch_dir)
    runs = sinks.committed_runs(spark, scratch_dir)
    assert sinks.read_mart(spark, scratch_dir, "t").count() == 4
    assert sinks.superseded_folders(spark, scratch_dir) == [f"{scratch_dir}/runs/{r}" for r in runs[2:]]
    assert [spark.read.parquet(f"{f}/t").count() for f in sinks.superseded_folders(spark, scratch_dir, keep=1)] == [3, 2, 1]
    with pytest.raises(ValueError):
        sinks.superseded_folders(spark, scratch_dir, keep=0)
    # A host whose clock is an hour behind publishes next.
    path = sinks.write_mart(spark.range(9), scratch_dir, "late", "t")
    row = spark.createDataFrame([("late", "t", 5)], "run_id string, marts string, number long")
    row.withColumn("committed_at", F.expr("current_timestamp() - INTERVAL 1 HOUR")).write.mode("append").parquet(f"{scratch_dir}/commits")
    assert path.startswith(scratch_dir) and sinks.read_mart(spark, scratch_dir, "t").count() == 9


def test_drawing_an_audit_sample_publishes_nothing(spark, sf0001):
    jobs.review_queue(spark, sf0001)
    root = publish_folder(spark, "review_queue")
    current = sinks.current_run(spark, root)
    assert jobs.review_audit_sample(spark, sf0001).count() > 0
    assert sinks.current_run(spark, root) == current
    assert spark.conf.get("spark.checkpoint.dir") not in root


def test_a_mart_by_month_is_written_without_gathering_its_months(spark, scratch_dir):
    """Each of four tasks writes its own rows of both months, so no row is sent anywhere."""
    rows = spark.range(0, 40, 1, 4).selectExpr("id", "id % 2 AS month")
    path = sinks.write_mart(rows, scratch_dir, "run", "mart", "month")
    assert [len(list(Path(path).glob(f"month={m}/*.parquet"))) for m in (0, 1)] == [4, 4]
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(i, i % 2) for i in range(40)}

"""Small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attendlens.functions import expressions, sql
from attendlens.operators.links import reschedule_lead_shift
from attendlens.operators.review import review_audit_sample
from attendlens.plans import jobs, publish
from attendlens.session import publish_folder
from attendlens.sources import feeds, sinks


def test_rates_round_exactly_for_large_denominators(spark):
    row = spark.range(1).select(
        F.expr(sql.pct("150", "3000001")), F.expr(sql.basis_points("150", "3000000")),
        expressions.percent(F.lit(150), F.lit(3000001)), expressions.basis_points(F.lit(150), F.lit(3000000)),
        F.expr(sql.pct("1", "0")),
    ).first()
    # 150 of 3,000,001 is just below 0.005 %, 150 of 3,000,000 is just that.
    assert tuple(row) == (0.0, 1, 0.0, 1, None)


def test_a_move_sent_twice_counts_once(spark):
    day = dt.datetime(2024, 5, 1, 9)
    origin = (1, 7, "north", "follow_up", day, 2, None, True, False)
    target = (2, 7, "north", "follow_up", day + dt.timedelta(days=3), None, 1, False, True)
    slots = spark.createDataFrame(
        [origin, origin, target, target],
        "appointment_id long, patient_id long, location string, appointment_type string, scheduled_for timestamp_ntz, "
        "rescheduled_to_id long, rescheduled_from_id long, is_confirmed_reschedule_origin boolean, is_reschedule_target boolean",
    )
    assert [tuple(r) for r in reschedule_lead_shift(slots).collect()] == [("north", "follow_up", 1, 3.0, 3.0, 0)]


def test_repeated_queue_rows_are_drawn_one_by_one(spark):
    rows = [(i // 2, "north", "unlinked") for i in range(60)]
    queue = spark.createDataFrame(rows, "appointment_id long, location string, dq_reason string")
    drawn = [r["appointment_id"] for r in review_audit_sample(queue, k=20).collect()]
    assert len(drawn) == 20 and len(set(drawn)) > 10


def test_a_column_lost_between_two_reads_is_an_error(spark, scratch_dir, sf0001):
    doctors = spark.read.parquet(f"{sf0001}/doctors.parquet")
    doctors.write.parquet(f"{scratch_dir}/doctors.parquet")
    assert feeds.read_feed(spark, scratch_dir, "doctors").count() == doctors.count()
    doctors.drop("is_active").write.mode("overwrite").parquet(f"{scratch_dir}/doctors.parquet")
    with pytest.raises(feeds.FeedSchemaError):
        feeds.read_feed(spark, scratch_dir, "doctors")


@pytest.mark.parametrize("name", ["fact_appointments", "no_show_by_month", "review_queue"])
def test_published_tables_are_replaced(spark, sf0001, name):
    first = getattr(jobs, name)(spark, sf0001)
    getattr(jobs, name)(spark, sf0001)
    current = sinks.read_mart(spark, publish_folder(spark, name), name)
    assert current.count() == first.count() > 0
    assert current.inputFiles() != first.inputFiles()


def test_marts_are_found_where_the_build_left_them(spark, sf0001):
    counts = {r["mart"]: r["row_count"] for r in publish.build_marts(spark, sf0001).collect()}
    root = publish_folder(spark, "marts")
    assert {mart: sinks.read_mart(spark, root, mart).count() for mart in counts} == counts

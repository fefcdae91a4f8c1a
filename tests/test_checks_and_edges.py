"""Every check fails on an input built to break it; boundary cases of the rules.

Rows built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.functions import policy as P
from attendlens.functions import rules as R
from attendlens.functions.expressions import percent, week_start
from attendlens.operators import checks, graph, links, marts, review, staging
from attendlens.operators.facts import fact_appointments
from attendlens.sources import feeds as S
from tests.golden_data import AS_OF


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 0), (1, 3), (2, 3), (1, 8)], "n long, d long")
    got = [r.p for r in df.select(percent("n", "d").alias("p")).collect()]
    assert got == [14.38, None, 33.33, 66.67, 12.5]


def test_risk_tiers_at_their_boundaries(spark):
    df = spark.createDataFrame([(3, 10), (3, 20), (1, 7), (0, 5), (0, 0)], "t long, i long")
    got = [r.tier for r in df.select(F.expr(R.risk_tier("t", "i")).alias("tier")).collect()]
    assert got == ["high_risk", "medium_risk", "low_risk", "no_history", "no_history"]


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 3, 23, 0),), (dt.datetime(2024, 3, 4, 0, 0),), (dt.datetime(2024, 3, 10, 12),)],
        "ts timestamp_ntz",
    )
    got = [r.w for r in df.select(week_start("ts").alias("w")).collect()]
    assert got == [dt.datetime(2024, 2, 26), dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 4)]


def test_unique_and_not_null_find_repeats_and_nulls(spark, golden):
    patients = golden["patients"]
    doubled = patients.unionByName(patients.filter("patient_id = 1"))
    assert [tuple(r) for r in checks.check_unique(doubled, "patient_id").collect()] == [(1, 2)]
    assert checks.check_unique(patients, "patient_id").count() == 0
    assert [r.patient_id for r in checks.check_not_null(patients, "birth_year").collect()] == [6]


def test_accepted_values_and_relationship(spark, golden):
    fact = fact_appointments(golden["facts"])
    broken = fact.withColumn(
        "final_status", F.when(F.col("appointment_id") == 1, "late").otherwise(F.col("final_status"))
    )
    got = checks.check_accepted_values(broken, "final_status", P.CANONICAL_STATUSES).collect()
    assert [tuple(r) for r in got] == [("late", 1)]
    orphan = fact.withColumn(
        "patient_id", F.when(F.col("appointment_id") == 2, F.lit(404)).otherwise(F.col("patient_id"))
    )
    found = checks.check_relationship(orphan, "patient_id", golden["patients"], "patient_id").collect()
    assert [(r.appointment_id, r.patient_id) for r in found] == [(2, 404)]
    with_null = fact.withColumn("patient_id", F.when(F.col("appointment_id") == 2, None).otherwise(F.col("patient_id")))
    assert checks.check_not_null(with_null, "patient_id").count() == 1
    assert checks.check_relationship(with_null, "patient_id", golden["patients"], "patient_id").count() == 0


def test_rule_checks_catch_tampered_flags(golden):
    fact = fact_appointments(golden["facts"])
    tampered = fact.withColumn(
        "is_intended_visit", F.when(F.col("appointment_id") == 11, True).otherwise(F.col("is_intended_visit"))
    ).withColumn(
        "is_true_no_show", F.when(F.col("appointment_id") == 5, True).otherwise(F.col("is_true_no_show"))
    )
    assert checks.check_origins_not_intended(fact).count() == 0
    assert checks.check_no_show_unlinked(fact).count() == 0
    assert [r.appointment_id for r in checks.check_origins_not_intended(tampered).collect()] == [11]
    assert [r.appointment_id for r in checks.check_no_show_unlinked(tampered).collect()] == [5]


def test_queue_tie_out_counts_first(golden):
    fact = fact_appointments(golden["facts"])
    bridge = marts.reconciliation_bridge(fact)
    queue = review.review_queue(golden["facts"], AS_OF)
    assert checks.check_queue_ties_out(bridge, queue).count() == 0
    short = checks.check_queue_ties_out(bridge, queue.filter("appointment_id != 10")).collect()
    assert [tuple(r) for r in short] == [(7, 6, 1)]
    empty = checks.check_queue_ties_out(bridge, queue.limit(0)).collect()
    assert [tuple(r) for r in empty] == [(7, 0, 7)]


def test_population_tie_out_sees_fan_out(spark, golden):
    fact = fact_appointments(golden["facts"])
    raw = spark.range(24).withColumnRenamed("id", "appointment_id")
    assert checks.check_population_ties_out(raw, fact).first().ties_out is True
    fanned = fact.unionByName(fact.filter("patient_id = 1"))
    r = checks.check_population_ties_out(raw, fanned).first()
    assert (r.raw_count, r.fact_count, r.ties_out) == (24, 29, False)


def test_freshness_pass_warn_error(spark):
    newest = dt.datetime(2024, 12, 30, 12, 0)
    appts = spark.createDataFrame([(newest,)], "booked_at timestamp_ntz")
    empty = spark.createDataFrame([], "posted_at timestamp_ntz")
    other = spark.createDataFrame([(newest,)], "registered_at timestamp_ntz")
    doctors = spark.createDataFrame([(newest,)], "hired_at timestamp_ntz")
    feeds = {"appointments": appts, "billing_lines": empty, "patients": other, "doctors": doctors}
    statuses = []
    for hours in (36, 37, 49):
        rows = {r.feed: r for r in checks.feed_freshness(feeds, newest + dt.timedelta(hours=hours)).collect()}
        statuses.append(rows["appointments"].status)
        assert rows["billing_lines"].status == "error" and rows["billing_lines"].newest_at is None
    assert statuses == ["pass", "warn", "error"]


def test_ledger_guard_and_queue_growth(spark):
    ledger = spark.createDataFrame(
        [(i, "attended", "rv", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)) for i in (1, 2, 3)],
        S.CONFIRMED_LEDGER,
    )
    lost = checks.check_ledger_not_shrunk(ledger, ledger.filter("appointment_id != 2")).collect()
    assert [tuple(r) for r in lost] == [(2, 3, 2)]
    assert checks.check_ledger_not_shrunk(ledger, ledger).count() == 0
    previous = spark.range(10)
    grown_50 = checks.check_queue_growth(previous, spark.range(60)).first()
    grown_51 = checks.check_queue_growth(previous, spark.range(61)).first()
    assert (grown_50.growth, grown_50.tripped) == (50, False)
    assert (grown_51.growth, grown_51.tripped) == (51, True)


def test_empty_fact_gives_one_bridge_row(spark, golden):
    empty = fact_appointments(golden["facts"]).limit(0)
    rows = marts.reconciliation_bridge(empty).collect()
    assert len(rows) == 1
    assert rows[0].total_slots == 0 and rows[0].true_no_show_rate_pct is None and rows[0].gap_pct is None


def _raw_slots(spark, rows):
    base = dt.datetime(2024, 5, 1, 9, 0)
    data = [
        (i, p, 1, "North", "Follow_Up", base, base, None, None, None, to, frm, status, base)
        for i, p, status, to, frm in rows
    ]
    return staging.stage_appointments(spark.createDataFrame(data, S.APPOINTMENTS))


def test_self_link_and_two_slot_cycle_validate_and_terminate(spark):
    appts = _raw_slots(
        spark,
        [
            (1, 1, "rescheduled", 1, 1),
            (2, 2, "rescheduled", 3, 3),
            (3, 2, "rescheduled", 2, 2),
            (4, 3, "rescheduled", 5, None),
            (5, 3, "attended", None, 4),
        ],
    )
    chains = {r.appointment_id: r for r in links.reschedule_chains(appts).collect()}
    assert chains[1].is_chain_validated and chains[2].is_chain_validated and chains[3].is_chain_validated
    fact = appts.withColumn("final_status", F.col("canonical_status"))
    visits = {r.root_id: r for r in graph.logical_visits(links.reschedule_chains(appts), fact).collect()}
    assert visits[1].is_cycle and visits[2].is_cycle and 3 not in visits
    assert (visits[4].last_id, visits[4].hops, visits[4].final_status, visits[4].is_cycle) == (5, 1, "attended", False)


def test_long_chain_is_truncated_at_max_hops(spark):
    n = 8
    rows = [(1, 9, "rescheduled", 2, None)]
    rows += [(i, 9, "rescheduled", i + 1, i - 1) for i in range(2, n)]
    rows += [(n, 9, "attended", None, n - 1)]
    appts = _raw_slots(spark, rows)
    fact = appts.withColumn("final_status", F.col("canonical_status"))
    chains = links.reschedule_chains(appts)
    full = graph.logical_visits(chains, fact, max_hops=20).collect()
    assert [(r.root_id, r.last_id, r.hops, r.is_truncated) for r in full] == [(1, n, n - 1, False)]
    cut = graph.logical_visits(chains, fact, max_hops=5).collect()
    assert [(r.root_id, r.last_id, r.hops, r.is_truncated) for r in cut] == [(1, 6, 5, True)]
    exact = graph.logical_visits(chains, fact, max_hops=n - 1).collect()
    assert [(r.last_id, r.hops, r.is_truncated) for r in exact] == [(n, n - 1, False)]


def test_components_join_links_in_either_direction(spark):
    data = [
        (1, 1, 1, "North", "x", None, None, None, None, None, 2, None, "rescheduled", None),
        (2, 1, 1, "North", "x", None, None, None, None, None, None, None, "attended", None),
        (3, 2, 1, "North", "x", None, None, None, None, None, None, 2, "attended", None),
        (4, 3, 1, "North", "x", None, None, None, None, None, 99, None, "rescheduled", None),
        (5, 3, 1, "North", "x", None, None, None, None, None, None, 6, "attended", None),
        (6, 3, 1, "North", "x", None, None, None, None, None, None, None, "attended", None),
    ]
    raw = spark.createDataFrame(data, S.APPOINTMENTS)
    got = {r.appointment_id: (r.component_id, r.component_size) for r in graph.chain_components(raw).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2)}


def test_duplicate_slots_keep_the_lowest_id(spark):
    t = dt.datetime(2024, 5, 1, 9)
    data = [
        (10, 1, 1, "North", "x", t, None, None, None, None, None, None, "attended", t),
        (11, 1, 1, "North", "x", t, None, None, None, None, None, None, "attended", t),
        (11, 1, 1, "North", "x", t, None, None, None, None, None, None, "attended", t),
        (12, 1, 1, "north", "x", t, None, None, None, None, None, None, "attended", t),
        (13, None, 1, "North", "x", t, None, None, None, None, None, None, "attended", t),
        (14, None, 1, "North", "x", t, None, None, None, None, None, None, "attended", t),
    ]
    appts = staging.stage_appointments(spark.createDataFrame(data, S.APPOINTMENTS))
    got = sorted(tuple(r) for r in links.duplicate_slots(appts).collect())
    assert got == [(10, 10, True, 2), (11, 10, False, 2), (13, 13, True, 2), (14, 13, False, 2)]


def test_schema_check_rejects_a_missing_column(spark):
    import pytest

    df = spark.createDataFrame([(1,)], T.StructType([T.StructField("patient_id", T.LongType())]))
    with pytest.raises(S.FeedSchemaError):
        S.conform(df, S.PATIENTS, "patients")


def test_queue_labels_stay_in_their_domains(golden):
    queue = review.review_queue(golden["facts"], AS_OF).select("dq_reason", "billing_hint").collect()
    assert {r.dq_reason for r in queue} <= set(P.DQ_REASONS)
    assert {r.billing_hint for r in queue} <= set(P.BILLING_HINTS)


def test_staged_feeds_as_sql_views(spark, sf0001):
    from attendlens.plans.feeds import StagedFeeds

    names = StagedFeeds(spark, sf0001).register_views("t_")
    assert names == ["t_stage_patients", "t_stage_doctors", "t_stage_appointments", "t_stage_billing", "t_fact_appointments"]
    row = spark.sql("SELECT count(*) AS n, count_if(final_status = 'flagged_dq') AS f FROM t_fact_appointments").first()
    assert row.n > 0 and row.f > 0


def test_link_validation_works_on_other_tables(spark):
    # Made-up support tickets for the test: 1 -> 2 is a valid hand-over, 3 -> 4
    # points at a ticket of another customer, 5 -> 9 points nowhere.
    tickets = spark.createDataFrame(
        [(1, "a", 2, None), (2, "a", None, 1), (3, "b", 4, None), (4, "c", None, 3), (5, "d", 9, None)],
        "ticket_id long, customer string, handed_to long, handed_from long",
    )
    rows = links.validate_links(
        tickets, "ticket_id", "handed_to", "handed_from", "customer", origins="handed_to IS NOT NULL"
    ).collect()
    got = {r.origin_id: (r.is_chain_validated, r.is_broken_chain) for r in rows}
    assert got == {1: (True, False), 3: (False, True), 5: (False, True)}

"""Graph jobs (components, logical visits) and the publishing jobs against DuckDB."""

from __future__ import annotations

import pytest

from attendlens.plans import jobs

GRAPH_JOBS = {
    "chain_components": jobs.chain_components,
    "logical_visits": jobs.logical_visits,
    "chain_length_profile": jobs.chain_length_profile,
    "logical_visit_rates": jobs.logical_visit_rates,
    "data_tests": jobs.data_tests,
    "build_marts": jobs.build_marts,
}


def test_components_of_long_paths_stay_whole(spark):
    """Ids lie in random order on the path, so labels cannot simply run along it."""
    import random

    from attendlens.operators.graph import connected_components

    ids = list(range(1500))
    random.Random(7).shuffle(ids)
    edges = [*zip(ids, ids[1:]), (5000, 5000), (6001, 6000), (None, 3), (6001, 6000)]
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    found = {r["node"]: r["component_id"] for r in rows}
    assert len(rows) == len(found) == 1503
    assert found == {**{i: 0 for i in ids}, 5000: 5000, 6000: 6000, 6001: 6000}


def test_components_need_few_rounds(spark, monkeypatch):
    from attendlens.operators import graph

    rounds = []
    contract = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda stars: rounds.append(1) or contract(stars))
    path = spark.range(1024).selectExpr("id AS src", "id + 1 AS dst")
    assert graph.connected_components(path).select("component_id").distinct().count() == 1
    assert len(rounds) <= 15


def test_many_links_are_dealt_over_more_tasks(spark, monkeypatch):
    """Each task groups a bounded number of ids, however few bytes they take."""
    from attendlens.operators import graph

    monkeypatch.setattr(graph, "ROWS_PER_TASK", 100)
    parts = []
    persist = graph._persist
    monkeypatch.setattr(graph, "_persist", lambda df: parts.append(df.rdd.getNumPartitions()) or persist(df))
    pairs = spark.range(2000).selectExpr("id AS appointment_id", "id ^ 1 AS rescheduled_to_id", "NULL::long AS rescheduled_from_id")
    found = graph.chain_components(pairs)
    assert {tuple(r) for r in found.collect()} == {(i, i // 2 * 2, 2) for i in range(2000)}
    assert min(parts) >= 20

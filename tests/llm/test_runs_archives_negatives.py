"""Runs, web archives and hard negatives against brute-force versions and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attendlens.llm.hard_negatives import AngularIndex, hard_negatives
from attendlens.llm.runs import periodic_runs, runs_of, word_runs
from attendlens.llm.warc import read_archive, write_archive


def runs_by_hand(words, min_words):
    """Every maximal stretch of every period, without those whose smallest period is another."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            own = words[start : start + length]
            if length >= max(min_words, 2 * period) and not any(own[q:] == own[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12), st.integers(1, 5), st.lists(st.sampled_from([b"a", b"b"]), max_size=9))
def test_runs_equal_brute_force(block, times, rest):
    words = rest + block * times + rest
    for min_words in (2, 12):
        assert word_runs(words, min_words) == runs_by_hand(words, min_words)


def test_runs_of_very_long_loops():
    draw = random.Random(5)
    block = [draw.randrange(50) for _ in range(9_000)]
    assert runs_of(block * 4, 18_000) == [(0, 36_000, 9_000)]
    assert runs_of([0] * 30_000) == [(0, 30_000, 1)]


def test_periodic_runs_of_texts(spark):
    texts = [None, "", " \n", "a b", "x " + "tic tac toe " * 5 + "end", "é\x1cü " * 12, "x " + "tic tac toe " * 5 + "end"]
    docs = spark.createDataFrame([(i, t, 0, "r") for i, t in enumerate(texts)], "doc_id long, text string, id int, runs string")
    rows = {r["doc_id"]: r for r in periodic_runs(docs.union(docs.limit(1))).collect()}
    assert [rows[i]["n_words"] for i in range(7)] == [0, 0, 0, 2, 17, 12, 17]
    assert [tuple(r) for r in rows[4]["runs"]] == [(1, 15, 3)]
    assert rows[4]["collapsed"] == rows[6]["collapsed"] == "x tic tac toe end"
    assert [tuple(r) for r in rows[5]["runs"]] == [(0, 12, 1)] and rows[5]["collapsed"] == "é\x1cü"
    assert rows[0]["runs"] == [] and rows[0]["collapsed"] == ""
    assert periodic_runs(docs.limit(0)).count() == 0


# Payloads made up to hold marks, and whole records, that a reader must not take for true ones.
INNER = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:id:777>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
AHEAD = "a\nWARC/1.0\r\nContent-Length: 30\r\n\r\n"
PAYLOADS = [
    "<p>é</p>", None, "", INNER, INNER * 3, AHEAD + "z\r\n", "\r\n\r\n", "WARC/1.0\r\n", "\nWARC/1.", "<p>é</p>", "",
    "long " * 900 + INNER + "y" * 9000 + AHEAD, *("p%d\r\n" % i * (i % 50) for i in range(400)),
]


@pytest.mark.parametrize("compression, part_bytes", [("none", None), ("none", 1_500), ("none", 20_011), ("gzip", None)])
def test_archives_come_back_as_written(spark, scratch_dir, compression, part_bytes):
    rows = [(i, f"http://h/WARC/1.0?{i}\n" if i % 3 else None, p, "c") for i, p in enumerate(PAYLOADS)]
    rows += [(None, "u", "<p>é</p>", "c"), (None, "u", "only without id", "c"), rows[8]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archive(pages.repartition(2), f"{scratch_dir}/archive", compression=compression)
    first = {}
    for i, _, payload, _ in rows:
        if i is not None:
            first[payload or ""] = min(i, first.get(payload or "", i))
    expected = []
    for i, url, payload, _ in rows:
        data, original = (payload or "").encode(), first.get(payload or "")
        revisit = original is not None and i != original
        expected.append((
            None if i is None else str(i), "revisit" if revisit else "response", url and url.replace("\n", "%0A"),
            str(original) if revisit else None, base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data),
            b"" if revisit else data,
        ))
    settings_before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        if part_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
        found = [(*r[:6], bytes(r[6])) for r in read_archive(spark, f"{scratch_dir}/archive").collect()]
    finally:
        for key, value in settings_before.items():
            spark.conf.set(key, value)
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_archive(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archive(pages, f"{scratch_dir}/archive")
    assert read_archive(spark, f"{scratch_dir}/archive").count() == 0


def test_small_payloads_are_not_revisited(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    write_archive(pages, f"{scratch_dir}/archive", min_revisit_bytes=3)
    found = {r["record_id"]: (r["record_type"], r["refers_to"]) for r in read_archive(spark, f"{scratch_dir}/archive").collect()}
    assert found == {"1": ("response", None), "2": ("response", None), "3": ("response", None), "4": ("revisit", "3")}


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + draw.normal(size=6) * 0.4).round(1).tolist(), int(draw.integers(4))) for i in range(300)]
    rows += [(300, [0.0] * 6, 1), (301, [0.0] * 6, 2), (302, rows[0][1], 9)]
    odd = [(303, None, 1), (304, [1.0, None] * 3, 1), (305, [float("nan")] * 6, 1), (306, [1.0] * 6, None), (307, [1.0], 1), (None, [1.0] * 6, 1), rows[5]]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, id int")
    found = sorted(map(tuple, hard_negatives(vectors, vectors.filter("vec_id % 10 = 0"), 3, 4, 60, 16).collect()))
    values = {i: (np.floor(16 * np.array(v)).astype(int), label) for i, v, label in rows}
    expected = []
    for anchor in range(0, 303, 10):
        query, own = values[anchor]
        scored = sorted((-int(v @ query), i, label) for i, (v, label) in values.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == own][:3]:
            near = [s for s in scored if s[2] != own and -60 * minus <= -100 * s[0] <= -100 * minus][:4]
            expected += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(near, 1)]
    assert found == sorted(expected) and len(found) > 100
    assert hard_negatives(vectors.limit(0), vectors).count() == 0
    assert hard_negatives(vectors, vectors.limit(0)).count() == 0


def test_score_bounds_hold_for_equal_opposite_and_zero_vectors():
    draw = np.random.default_rng(4)
    values = draw.integers(-500, 500, (200, 8))
    values = np.concatenate([values, values * 1000, -values, np.zeros((1, 8), int)])
    index = AngularIndex(np.arange(len(values)), draw.integers(0, 20, len(values)), values)
    for query in values:
        lower, upper = index.bounds(query)
        assert ((lower <= values @ query) & (values @ query <= upper)).all()

"""The stages keep clean documents, and what they decide takes effect."""

from __future__ import annotations

import random

import corpus_pipeline


def random_text(seed, words=60):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=words))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_stages_on_the_small_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    all_, civil, cleaned, single, clean = counts
    assert all_ > civil == cleaned > single > clean > 0.7 * all_
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == clean


def test_different_texts_of_one_id_are_judged_apart(spark):
    a, b, c = map(random_text, range(3))
    docs = documents(spark, [(1, a), (2, a), (2, b), (2, b), (3, b), (3, c), (4, None), (4, None), (5, "")])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, a), (2, b), (3, c), (4, None)]


def test_documents_without_an_id_are_compared(spark, tmp_path):
    a, b, c, leak = map(random_text, range(4))
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(None, a), (7, a), (None, b), (None, b), (None, c), (None, f"{c} {leak}"), (8, leak), (8, c)])
    single = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert sorted(map(tuple, single.collect()), key=str) == sorted(
        [(7, a), (None, b), (None, f"{c} {leak}"), (8, leak), (8, c)], key=str
    )
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([(7, a), (None, b), (8, c)], key=str)


def test_columns_named_as_the_stages_name_theirs(spark, tmp_path):
    a, b = map(random_text, range(2))
    spark.createDataFrame([(0, b)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(
        [(1, a, "s", 0, 7, "k"), (2, a, "s", 0, 8, "l"), (3, b, "s", 0, 9, "m")],
        "doc_id long, text string, source string, n_chars long, lines_dropped int, row_key string",
    )
    for stage in (corpus_pipeline.drop_site_lines, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    assert [tuple(r) for r in docs.collect()] == [(1, a, "s", len(a), 7, "k")]

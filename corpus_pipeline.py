"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of the
input tables) and returns a DataFrame, which is written as Parquet and read
again as the next step's ``docs``; all but the last keep the columns of
``documents``. Documents without an id, or with a repeated one, are compared
like all others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.llm import queries
from attendlens.llm.columns import fresh_name
from attendlens.llm.decontamination import contaminated
from attendlens.llm.line_dedup import drop_boilerplate
from attendlens.llm.packing import pack_documents
from attendlens.llm.simhash import near_duplicates
from attendlens.llm.toxicity import toxicity_score
from attendlens.session import workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity probability is below one half."""
    model = queries.toxicity_model(spark, folder)
    return docs.filter(toxicity_score(F.col("text"), model) < 0.5)


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    cleaned = drop_boilerplate(docs, dropped_col=fresh_name("lines_dropped", docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key, and its name: the id and a hash of the text, never null, rows without an id last."""
    name = fresh_name("row_key", docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.md5("text").alias("text_hash"))
    return docs.withColumn(name, key), name


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one without an id only if none has one."""
    keyed, key = with_row_key(docs)
    groups = near_duplicates(keyed, shingle_words=3, max_distance=2, id_col=key)
    first = groups.select(F.col("component_id").alias(key)).distinct()
    # Copies without an id share a key: dropped before the join, they don't fill one of its tasks.
    return keyed.dropDuplicates([key]).join(first, key, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    keyed, key = with_row_key(docs)
    leaks = contaminated(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=key)
    return keyed.join(leaks.select(key).distinct(), key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all remaining documents in training sequences, with their token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, end_id=1, capacity=queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_site_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's written result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = workspace(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs

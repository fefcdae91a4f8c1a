"""Corpus jobs of (spark, table folder): each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.llm import bit_sliced, licenses, line_dedup, packing, simhash, token_counts, toxicity, url_rules, warc
from attendlens.llm.decontamination import contaminated
from attendlens.llm.substring_dedup import drop_repeated_bytes
from attendlens.session import workspace

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
#: The share of labelled documents that the toxicity model never learns from: one in so many.
HELD_OUT = 5

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SITE_RULES = (
    url_rules.UrlRule("net/", url_rules.BLOCK),
    url_rules.UrlRule("example.net/en/", url_rules.ALLOW),
    url_rules.UrlRule("example.com/de/", url_rules.BLOCK),
    url_rules.UrlRule("org/fr/", url_rules.ALLOW),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), CONTEXT_TOKENS)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in full training sequences, with a checksum of their ids."""
    packed = packing.pack_documents(
        _table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def is_held_out(id_col: str = "doc_id") -> F.Column:
    return F.crc32(F.col(id_col).cast("string")) % HELD_OUT == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.NGramClassifier:
    """The classifier that labelled documents outside the held-out share teach."""
    labels = _table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.train(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity probability for every document."""
    model = toxicity_model(spark, folder)
    scored = _table(spark, folder, "documents").select(
        "doc_id", is_held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return bit_sliced.exact_top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document names, and where."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"), LICENSE_PHRASES)
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    cleaned = drop_repeated_bytes(_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold text of the benchmark, with the items they hold."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by the rules for its site or else the general ones."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "general_rule"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page without repeated payloads, and return what a reader finds in the archive."""
    archive = f"{workspace(spark, 'web_archive')}/records"
    warc.write_archive(_table(spark, folder, "pages"), archive, compression="gzip")
    # A response's digest is taken from the payload that was read, not from what its header says.
    digest = F.when(F.col("record_type") == "response", warc.sha1_base32("payload")).otherwise(F.col("payload_digest"))
    return warc.read_archive(spark, archive).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )

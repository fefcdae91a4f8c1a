"""Near-duplicate documents by SimHash fingerprints, found with ball hashing.

Two 64-bit fingerprints that differ in at most ``2 h`` bits have a common
value within ``h`` bits of both. So every distinct fingerprint emits all values
within ``h`` bits of itself, and fingerprints that meet on a value are linked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendlens.operators.graph import connected_components
from attendlens.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BLOCK = 65_536


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, A-Z in lower case. A bit
    is set if over half of the shingles' XXH64 values have it; a text of fewer
    words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = _WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z alone
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts, joined, size = [0, *(ends[:-1] + 1).tolist()], b" ".join(words), min(shingle_words, len(words))
    spans = list(zip(starts, ends[size - 1 :].tolist()))
    ones = np.zeros(BITS, "int64")
    for at in range(0, len(spans), _BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at : at + _BLOCK]], "<u8")
        bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint_of`` over a column; null texts count as empty."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``src``, ``dst``) that join all of ``prints.fingerprint`` within ``max_distance`` bits.

    All fingerprints that emit one value lie within ``max_distance`` of each
    other, so linking each to the smallest of them loses no connection and
    makes no pairs within the group. A group has at most as many members as a
    ball has values (65 for a distance of 2), however many documents there are.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: fingerprints meet at half of it")
    masks = [
        _signed(sum(1 << bit for bit in flipped))
        for n in range(max_distance // 2 + 1)
        for flipped in combinations(range(BITS), n)
    ]
    # Each row becomes 65 or more: few and small partitions are dealt out before that.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.repartition(parts, "fingerprint").select(
        "fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    smallest = F.min("fingerprint").over(Window.partitionBy("variant"))
    return (
        variants.select(F.col("fingerprint").alias("src"), smallest.alias("dst"))
        .filter("src <> dst")
        .distinct()
        .filter(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns the id, ``fingerprint`` (signed 64-bit) and ``component_id``: the
    smallest id reachable over fingerprints that differ in at most
    ``max_distance`` bits. One row per input row; texts that are null, empty or
    blank have fingerprint 0 and are linked like any others. Rows without an id
    take part but never name a group, unless it has no id at all.

    Documents with one fingerprint are one node, so copies cost nothing after
    the first aggregation. The fingerprints are written to the checkpoint
    folder once, as several steps read them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col), simhash(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("smallest_id"))
    members = connected_components(linked_fingerprints(nodes, max_distance)).withColumnsRenamed(
        {"node": "fingerprint", "component_id": "group"}
    )
    grouped = nodes.join(members, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    names = grouped.groupBy("group").agg(F.min("smallest_id").alias("component_id"))
    named = grouped.join(names, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")

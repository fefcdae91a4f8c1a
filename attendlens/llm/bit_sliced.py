"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and indexed in blocks. For each component,
the index holds one bitmap per binary digit: which rows of the block have it
set. A query's scores for a whole block are then sums of shifted bitmaps,
computed digit by digit with bitwise operations, and again lie in bitmaps. The
top rows are picked from the most significant digit down; rows tied at the end
of the list are chosen by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendlens.llm.vector_blocks import quantised, search_blocks


class _Sum:
    """An unsigned sum of bitmaps: digit i of every row's total is ``digits[i]``.

    Up to two bitmaps may wait at a digit; a third one sets off a full adder,
    so most additions touch one digit or two.
    """

    def __init__(self) -> None:
        self.waiting: list[list[np.ndarray]] = []

    def add(self, digit: int, bits: np.ndarray) -> None:
        while True:
            while len(self.waiting) <= digit:
                self.waiting.append([])
            here = self.waiting[digit]
            if len(here) < 2:
                here.append(bits)
                return
            a, b = here
            either = a ^ b
            here[:] = [either ^ bits]
            bits = (a & b) | (either & bits)
            digit += 1

    def digits(self, rows: int) -> list[np.ndarray]:
        zero, digit = np.zeros((rows + 63) // 64, "u8"), 0
        while digit < len(self.waiting):
            here = self.waiting[digit]
            if len(here) == 2:
                a, b = here
                here[:] = [a ^ b]
                self.add(digit + 1, a & b)
            digit += 1
        return [here[0] if here else zero for here in self.waiting]


class BitSlicedIndex:
    """``values``: one row of integers per vector; ``ids`` ascending, so that ties go to the first row."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = values.min(axis=0)
        above = values - self.low
        self.widths = [int(top).bit_length() for top in above.max(axis=0)]
        self.slices = [
            [_bitmap((above[:, d] >> digit) & 1) for digit in range(width)] for d, width in enumerate(self.widths)
        ]
        self.everyone = _bitmap(np.ones(len(ids), "u1"))

    def top(self, query: np.ndarray, k: int, skip_id: int | None) -> list[tuple[int, int]]:
        """(id, score) of the ``k`` rows with the highest inner product, without ``skip_id``."""
        total = _Sum()
        for weight, slices in zip(query.tolist(), self.slices):
            # A negative weight adds its size for every digit that is not set: the order is the same.
            size, shift = abs(weight), 0
            digits = slices if weight > 0 else [~bits for bits in slices] if weight else []
            while size:
                if size & 1:
                    for digit, bits in enumerate(digits):
                        total.add(digit + shift, bits)
                size >>= 1
                shift += 1
        left = self.everyone
        if skip_id is not None and (at := int(np.searchsorted(self.ids, skip_id))) < len(self.ids):
            left = left.copy()
            while at < len(self.ids) and self.ids[at] == skip_id:
                left[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
                at += 1
        sure, n_sure = np.zeros_like(left), 0
        for bits in reversed(total.digits(len(self.ids))):
            high = left & bits
            n_high = int(np.bitwise_count(high).sum())
            if n_sure + n_high > k:
                left = high
            else:
                sure, n_sure, left = sure | high, n_sure + n_high, left & ~bits
                if n_sure == k:
                    break
        rows = [*_rows(sure), *_rows(left)[: k - n_sure]]
        scores = self.values[rows] @ query
        return sorted(zip(self.ids[rows].tolist(), scores.tolist()), key=lambda r: (-r[1], r[0]))


def _bitmap(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits.astype("u1"), bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")


def _rows(bitmap: np.ndarray) -> list[int]:
    return np.flatnonzero(np.unpackbits(bitmap.view("u1"), bitorder="little")).tolist()


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Components x become floor(``scale`` * x). Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores go to the smaller id, and
    a vector never answers a query with its own id. Vectors that are null, hold
    null or non-finite components, or have no id take no part; vectors of other
    lengths than the query's are not compared with it. Rows that share an
    id count once, as the smallest vector. Scores must fit 64-bit integers.

    Vectors are dealt at random into blocks, each indexed once, and every query
    visits every block. Each block returns its own top ``k``, so only those
    meet to be ranked.
    """
    rows = quantised(vectors, scale, id_col, vector_col)
    asked = quantised(queries, scale, id_col, vector_col).groupBy("id").agg(F.min("v").alias("v"))

    def build(block: pd.DataFrame) -> dict[int, BitSlicedIndex]:
        block = block.drop_duplicates("id")
        return {
            dims: BitSlicedIndex(part["id"].to_numpy("i8"), np.stack(part["v"]).astype("i8"))
            for dims, part in block.groupby(block["v"].map(len))
        }

    def search(indexes: dict[int, BitSlicedIndex], batch: pd.DataFrame) -> pd.DataFrame:
        found = [
            (query, row, score)
            for query, weights in zip(batch["id"].tolist(), batch["v"])
            if len(weights) in indexes
            for row, score in indexes[len(weights)].top(np.asarray(weights, "i8"), k, query)
        ]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = search_blocks(rows, asked, build, search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )

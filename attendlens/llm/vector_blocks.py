"""Searching all vectors in blocks: every query meets every block, and no block is built or moved twice."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a block, which one task holds in memory.
BLOCK_ROWS = 32_768

Index = TypeVar("Index")


def quantised(vectors: DataFrame, scale: int, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id``, the columns ``others`` and ``v``, which is floor(``scale`` * x) of each component x.

    Rows without an id or vector, and those with a null or non-finite component, are left out.
    """
    usable = f"""`{id_col}` IS NOT NULL AND `{vector_col}` IS NOT NULL AND size(`{vector_col}`) > 0 AND
        forall(`{vector_col}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"""
    values = F.expr(f"transform(`{vector_col}`, x -> cast(floor({scale} * cast(x AS double)) AS long))")
    return vectors.filter(F.expr(f"coalesce({usable}, false)")).select(
        F.col(id_col).alias("id"), *(F.col(f"`{c}`") for c in others), values.alias("v")
    )


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    build: Callable[[pd.DataFrame], Index],
    search: Callable[[Index, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """What ``search`` finds for each batch of ``queries`` in the index that ``build`` makes of each block of ``rows``.

    Rows are dealt at random by ``id`` and reach their task once. Queries go to
    all blocks and stream past the index, so their number doesn't matter to a
    task's memory. ``build`` gets a block ordered by its columns, ``id`` first.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    dealt = rows.select(F.expr(f"pmod(xxhash64(id), {blocks})").alias("block"), F.lit(False).alias("asks"), "*")
    asked = queries.select(F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), F.lit(True).alias("asks"), "*")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, waiting, index = None, [], None
        for batch in batches:
            for (number, asks), part in batch.groupby(["block", "asks"]):
                if number != block:
                    block, waiting, index = number, [], None
                if not asks:
                    waiting.append(part)
                elif waiting or index is not None:
                    if waiting:
                        index, waiting = build(pd.concat(waiting, ignore_index=True)), []
                    yield search(index, part)

    together = dealt.unionByName(asked, allowMissingColumns=True)
    order = ["block", "asks", *rows.columns]
    return together.repartition(blocks, "block").sortWithinPartitions(*order).mapInPandas(visit, schema)

"""Benchmark passages in training texts, found with spaced seeds.

A seed is a fixed mask over neighbouring words: words under a ``0`` are
ignored, so a seed still matches when one of those was replaced. Seeds of the
benchmark and of the documents are joined on their hashes. Each hit lines a
benchmark item up with a place in a document; there, all words are compared.

Only built-in functions run: no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Wherever two of ``MIN_WORDS`` neighbouring words are replaced, one of these fits beside them.
MASKS = ("11101011", "11001111", "1100100101011")
MIN_WORDS = 13
MIN_SIMILARITY = 0.8
#: Seeds that every executor can hold: at 20 bytes a row, about 40 MB.
BROADCAST_SEEDS = 2_000_000


def _word_hashes(text_col: str) -> Column:
    """A hash for each word: a run of letters and digits, in lower case."""
    return F.expr(
        f"transform(filter(split(lower(`{text_col}`), '[^\\\\p{{L}}\\\\p{{N}}]+'), w -> w <> ''), w -> xxhash64(w))"
    )


def _seeds(df: DataFrame, keep: list[str], masks: list[str], where: list[str] | None = None) -> DataFrame:
    """``seed`` and its place ``at`` for every window of ``words`` under every mask, or under those whose ``where`` holds.

    Each mask's number goes into its hashes. Places are exploded, not seeds:
    the hashes are then computed in generated code, which the higher-order
    functions on arrays are not, and no row is built for a seed before the join.
    """
    hashed = []
    for number, mask in enumerate(masks):
        kept = ", ".join(f"get(words, at + {place})" for place, bit in enumerate(mask) if bit == "1")
        fits = f"at + {len(mask)} <= size(words)" + (f" AND {where[number]}" if where else "")
        hashed.append(f"if({fits}, xxhash64({number}, {kept}), null)")
    shortest = min(map(len, masks))
    places = f"if(size(words) < {shortest}, array(), sequence(0, size(words) - {shortest}))"
    # The outer form keeps the optimizer from computing the words once more to drop empty arrays.
    found = df.select(*keep, "words", F.explode_outer(F.expr(places)).alias("at"))
    return found.select(*keep, "at", F.explode(F.expr(f"array({', '.join(hashed)})")).alias("seed")).filter(
        "seed IS NOT NULL AND at IS NOT NULL"
    )


def _similarity(item: str, doc: str, shift: str, size: int) -> str:
    """SQL: the highest share of equal words over all stretches of ``size`` item words (or all of a shorter item)."""
    equal = f"transform({item}, (w, i) -> int(w <=> get({doc}, i + {shift})))"
    width = f"least({size}, size({item}))"
    stretches = f"""transform(sequence(0, size({item}) - {width}),
        s -> aggregate(slice(equal, s + 1, {width}), 0, (n, e) -> n + e))"""
    return f"array_max({stretches.replace('equal', f'({equal})')}) / {width}"


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    masks: tuple[str, ...] = MASKS,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds, in whole or in part.

    A pair is returned if ``min_words`` neighbouring words of the item (all of
    a shorter item) stand in the document with at most a share of
    1 - ``min_similarity`` replaced. Limits looser than the default ones need
    other ``masks``: only places where a seed is left whole are compared.
    Columns: the two ids, ``first_word`` (where the item's first word falls in
    the document; below 0 if it is cut off) and ``similarity``, of the best
    such place. Items shorter than the longest mask match word for word: a mask
    of their own length covers them. Texts without words match nothing, nor do
    null ones; documents or items without an id are passed over, and repeated
    rows give one pair.

    The benchmark's seeds are counted: up to ``BROADCAST_SEEDS`` go to every
    executor, so that no document word is shuffled; beyond, both sides are.
    """
    items = (
        benchmark.filter(F.col(item_col).isNotNull())
        .select(F.col(item_col).alias("item"), _word_hashes(text_col).alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    longest = max(map(len, masks))
    # At most one length for each word of the longest mask.
    short = sorted(r[0] for r in items.select(F.size("words")).filter(F.size("words") < longest).distinct().collect())
    seeded = [*masks, *("1" * n for n in short)]
    where = [*[f"size(words) >= {longest}"] * len(masks), *(f"size(words) = {n}" for n in short)]
    item_seeds = _seeds(items, ["item"], seeded, where).withColumnRenamed("at", "item_at").distinct()
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    texts = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), _word_hashes(text_col).alias("words")
    )
    places = (
        _seeds(texts, ["doc"], seeded)
        .join(item_seeds, "seed")
        .select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    compared = (
        places.join(items.withColumnRenamed("words", "item_words"), "item")
        .join(texts, "doc")
        .select("doc", "item", "shift", F.expr(_similarity("item_words", "words", "shift", min_words)).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("shift")).alias("back")))
    return compared.groupBy("doc", "item").agg(best.alias("best")).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col),
        (-F.col("best.back")).alias("first_word"), F.col("best.similarity").alias("similarity"),
    )

"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The angle between two vectors is at least the difference of their angles to
any third direction, and at most the sum. So the stored angles of all rows to a
few reference directions bound each score without a look at the components.
Only rows whose bounds overlap a wanted window of scores are scored exactly, in
integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendlens.llm.vector_blocks import quantised, search_blocks

#: Reference directions of a block: the mean vectors of its most frequent labels.
REFERENCES = 16
#: By how much of the product of two norms rounding may move a bound.
SLACK = 1e-6


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(np.square(vectors, dtype="f8").sum(axis=-1, keepdims=True))
    return vectors / np.where(norms, norms, 1), norms[..., 0]


class AngularIndex:
    """Rows of one length, ordered by id, with their angles to the reference directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        names, sizes = np.unique(labels, return_counts=True)
        largest = names[np.argsort(-sizes, kind="stable")[:REFERENCES]]
        self.references, _ = _unit(np.stack([values[labels == name].mean(axis=0) for name in largest]))
        units, self.norms = _unit(values)
        self.angles = self._to_references(units)

    def _to_references(self, units: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(units @ self.references.T, -1, 1))

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A lower and an upper bound of every row's score."""
        unit, norm = _unit(query)
        angles, scale = self._to_references(unit), self.norms * norm
        apart = self.angles + angles
        farthest = np.minimum(apart, 2 * np.pi - apart).min(axis=1)
        nearest = np.abs(self.angles - angles).max(axis=1)
        slack = SLACK * scale + 1e-3
        return scale * np.cos(farthest) - slack, scale * np.cos(nearest) + slack

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(id, score) of the ``k`` highest scores, ties to the smaller id."""
        first = np.lexsort((rows, -scores))[:k]
        return list(zip(self.ids[rows[first]].tolist(), scores[first].tolist()))

    def positives(self, anchor: int, label: object, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The best other rows of the anchor's label."""
        rows = np.flatnonzero((self.labels == label) & (self.ids != anchor))
        if len(rows) > k:
            # The rows with the highest upper bounds set a score that the others must be able to reach.
            upper = self.bounds(query)[1][rows]
            likely = np.argpartition(-upper, k - 1)[:k]
            rows = rows[upper >= (self.values[rows[likely]] @ query).min()]
        return self.best(rows, self.values[rows] @ query, k)

    def negatives(
        self, label: object, query: np.ndarray, windows: list[tuple[int, int]], k: int
    ) -> list[list[tuple[int, int]]]:
        """For each window of scores, the best rows of other labels in it."""
        lower, upper = self.bounds(query)
        overlaps = np.any([(upper >= low) & (lower <= high) for low, high in windows], axis=0)
        rows = np.flatnonzero(overlaps & (self.labels != label))
        scores = self.values[rows] @ query
        inside = [(scores >= low) & (scores <= high) for low, high in windows]
        return [self.best(rows[chosen], scores[chosen], k) for chosen in inside]


def _build(block: pd.DataFrame) -> dict[int, AngularIndex]:
    block = block.drop_duplicates("id")
    return {
        dims: AngularIndex(part["id"].to_numpy("i8"), part["label"].to_numpy(), np.stack(part["v"]).astype("i8"))
        for dims, part in block.groupby(block["v"].map(len))
    }


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the negatives that are hardest to tell from it.

    Scores are inner products of the components' floor(``scale`` * x). An
    anchor's positives are the ``positives`` best other rows of its label. Its
    negatives for one of them are the ``negatives`` best rows of other labels
    that score at most as high, and at least ``min_percent`` % of it; so a
    positive with a score below 0 has none. Equal scores go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id, label or
    vector, or with a null or non-finite component, take no part; vectors of
    different lengths don't meet. Rows that share an id count once, as the one
    with the smallest label, then vector. Scores must fit 64-bit integers.
    """
    label_type = vectors.schema[label_col].dataType.simpleString()

    def usable(df: DataFrame) -> DataFrame:
        kept = quantised(df.filter(F.col(label_col).isNotNull()), scale, id_col, vector_col, label_col)
        return kept.withColumnRenamed(label_col, "label")

    rows = usable(vectors)
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")

    def find_positives(indexes: dict[int, AngularIndex], batch: pd.DataFrame) -> pd.DataFrame:
        found = [
            (anchor, label, v, *match)
            for anchor, label, v in zip(batch["id"].tolist(), batch["label"], batch["v"])
            if len(v) in indexes
            for match in indexes[len(v)].positives(anchor, label, np.asarray(v, "i8"), positives)
        ]
        return pd.DataFrame(found, columns=["id", "label", "v", "positive_id", "positive_score"])

    best_first = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = search_blocks(
        rows, asked, _build, find_positives,
        f"id long, label {label_type}, v array<long>, positive_id long, positive_score long",
    ).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= positives)
    targets = pairs.filter("positive_score >= 0").groupBy("id").agg(
        F.first("label").alias("label"), F.first("v").alias("v"),
        F.sort_array(F.collect_list(F.struct("positive_score", "positive_id"))).alias("targets"),
    )

    def find_negatives(indexes: dict[int, AngularIndex], batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, label, v, targets in zip(batch["id"].tolist(), batch["label"], batch["v"], batch["targets"]):
            if len(v) in indexes:
                # In whole numbers: the least score that is min_percent % of the positive's.
                windows = [(-(-min_percent * t["positive_score"] // 100), t["positive_score"]) for t in targets]
                matches = indexes[len(v)].negatives(label, np.asarray(v, "i8"), windows, negatives)
                found += [
                    (anchor, t["positive_id"], row, t["positive_score"], score)
                    for t, best in zip(targets, matches) for row, score in best
                ]
        return pd.DataFrame(
            found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        )

    hardest = search_blocks(
        rows, targets, _build, find_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hardest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

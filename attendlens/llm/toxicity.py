"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the shares that single n-grams have among all its
n-grams, each scaled by the n-gram's naive Bayes log-count ratio between toxic
and other labelled texts. A logistic regression weighs them. Shares, unlike
counts, let one rule hold for a line and for a book.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_GRAMS = (3, 4, 5)
BUCKETS = 1 << 20
_BLOCK = 1 << 18


def _buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of a text, in blocks of bounded size."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(chars), _BLOCK):
        block = chars[at : at + _BLOCK + max(N_GRAMS) - 1]
        for n in N_GRAMS:
            size = min(_BLOCK, len(block) - n + 1)
            if size > 0:
                mixed = np.full(size, n, "u4")
                for i in range(n):
                    mixed = (mixed ^ block[i : i + size]) * np.uint32(0x01000193)
                    mixed ^= mixed >> np.uint32(15)
                yield mixed & np.uint32(BUCKETS - 1)


@dataclass(frozen=True)
class NGramClassifier:
    """``score`` is the logistic of ``bias`` plus the mean weight of a text's n-grams."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        table = np.zeros(BUCKETS, "f4")
        table[self.buckets] = self.weights
        return table

    def score(self, text: str | None, table: np.ndarray) -> float:
        total, n = 0.0, 0
        for found in _buckets(text):
            total += float(table[found].sum(dtype="f8"))
            n += len(found)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(n, 1), -500, 500))))


def fit(texts: list[str | None], toxic: list[int], features: int = 512, ridge: float = 1e-3) -> NGramClassifier:
    """Fit on labelled texts held in memory.

    The ``features`` n-grams whose presence tells the classes apart best enter
    the regression. With one class alone, every text gets its share (smoothed).
    """
    label = np.array(toxic, "f8")
    present = np.zeros((2, BUCKETS), "f4")
    for text, y in zip(texts, toxic):
        for found in _buckets(text):
            present[int(y), np.unique(found)] += 1
    n = np.maximum([len(label) - label.sum(), label.sum()], 1)
    ratio = np.log((present[1] + 1) / (n[1] + 2)) - np.log((present[0] + 1) / (n[0] + 2))
    spread = (present.sum(axis=0) + 1) / n.sum()
    apart = (present[1] / n[1] - present[0] / n[0]) ** 2 / spread
    chosen = np.sort(np.argsort(-apart, kind="stable")[:features])
    column = np.full(BUCKETS, -1, "i4")
    column[chosen] = np.arange(len(chosen))
    shares = np.zeros((len(texts), len(chosen)), "f4")
    for row, text in zip(shares, texts):
        total = 0
        for found in _buckets(text):
            total += len(found)
            hits = column[found]
            row += np.bincount(hits[hits >= 0], minlength=len(chosen)).astype("f4")
        row /= max(total, 1)
    shares *= ratio[chosen].astype("f4")
    scale = float(np.sqrt((shares.astype("f8") ** 2).sum() / max(len(texts), 1))) or 1.0
    weights, bias = _logistic_regression(shares / np.float32(scale), label, ridge)
    return NGramClassifier(chosen, (weights / scale * ratio[chosen]).astype("f4"), bias)


def _logistic_regression(x: np.ndarray, y: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Newton's method with a small ridge on the weights, not on the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = (y.sum() + 0.5) / (len(y) + 1)
    w = np.zeros(x.shape[1])
    w[-1] = np.log(share / (1 - share))
    penalty = np.full(len(w), ridge * max(len(y), 1) / 100)
    penalty[-1] = 1e-6
    if 0 < y.sum() < len(y):
        loss = np.inf
        step = 1.0
        for _ in range(60):
            z = x @ w
            now = float(np.logaddexp(0, z).sum() - y @ z + penalty @ w**2 / 2)
            if now > loss + 1e-9:  # went too far: go half the way back
                step /= 2
                w = before + step * delta
                if step < 1e-6:
                    break
                continue
            if loss - now < 1e-6 * max(1.0, abs(now)):
                break
            loss, before, step = now, w, 1.0
            p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            gradient = x.T @ (p - y) + penalty * w
            curved = (x * (p * (1 - p))[:, None].astype(x.dtype)).T @ x + np.diag(penalty + 1e-9)
            delta = -np.linalg.solve(curved, gradient)
            w = before + delta
    return w[:-1], float(w[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> NGramClassifier:
    """Fit on at most ``max_labelled`` labelled documents, drawn by a hash of their id.

    The bound makes the training set fit in one task, whatever the corpus has;
    rows without an id or a label are passed over. Without any labelled
    document, every text scores one half.
    """
    drawn = (
        labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(max_labelled)
    )
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "text": [], "toxic": []}), *batches])
        rows = rows.sort_values(["id", "toxic"], kind="stable")
        model = fit(rows["text"].tolist(), rows["toxic"].astype(int).tolist())
        yield pd.DataFrame({"buckets": [model.buckets.tolist()], "weights": [model.weights.tolist()], "bias": [model.bias]})

    row = chosen.repartition(1).mapInPandas(fit_all, "buckets array<long>, weights array<double>, bias double").first()
    if row is None:
        return NGramClassifier(np.zeros(0, "i8"), np.zeros(0, "f4"), 0.0)
    return NGramClassifier(np.array(row["buckets"], "i8"), np.array(row["weights"], "f4"), row["bias"])


def toxicity_score(text: Column, model: NGramClassifier) -> Column:
    """Probability of toxicity, 0 to 1, of whole texts; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for texts in batches:
            yield pd.Series([model.score(t, table) for t in texts], dtype="float64")

    return score(text)

"""No-show rates of providers and patients that few visits can't throw off."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions.beta import beta_point, log_gamma
from attendlens.session import ensure_checkpoint_dir

#: Beyond this a + b, members' rates can't be told from equal ones.
LARGEST_TOTAL = 1e9


def likelihood_sums(counts: pd.DataFrame, a: float, b: float) -> np.ndarray:
    """Log-likelihood of the members in ``counts``, its slopes in a and b, and its curvatures aa, ab, bb."""
    n, k, members = (counts[c].to_numpy("f8") for c in ("visits", "misses", "members"))
    ends = [log_gamma(x) for x in (a + k, b + n - k, a + b + n)]
    starts = [log_gamma(np.array([x])) for x in (a, b, a + b)]
    (va, ga, ha), (vb, gb, hb), (vt, gt, ht) = (
        [end - start for end, start in zip(*pair)] for pair in zip(ends, starts)
    )
    return np.stack([va + vb - vt, ga - gt, gb - gt, ha - ht, -ht, hb - ht]) @ members


def highest_point(sums: Callable[[float, float], np.ndarray], a: float, b: float) -> tuple[float, float]:
    """The a and b with the greatest likelihood, by Newton steps in their logarithms.

    A step that lowers the likelihood is halved; where the likelihood isn't concave, the step follows its slope.
    """
    at = np.log([a, b])
    now = sums(*np.exp(at))
    for _ in range(200):
        x = np.exp(at)
        slope = now[1:3] * x
        curve = np.array([[now[3], now[4]], [now[4], now[5]]]) * np.outer(x, x) + np.diag(slope)
        sizes, axes = np.linalg.eigh(curve)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(sizes), 1e-12))
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        while np.abs(step).max() > 1e-10:
            there = sums(*np.exp(at + step))
            if there[0] >= now[0] - 1e-12 * abs(now[0]):
                break
            step /= 2
        else:
            return tuple(np.exp(at))
        at, now = at + step, there
        if np.exp(at).sum() > LARGEST_TOTAL or np.exp(at).sum() < 1 / LARGEST_TOTAL:
            return tuple(np.exp(at))
    return tuple(np.exp(at))


def fit_prior(counts: DataFrame) -> tuple[float, float] | None:
    """The a and b of the beta distribution that members' chances of a miss come from; None if all are equal.

    ``counts`` holds how many ``members`` have each number of ``visits`` and ``misses``.
    Each evaluation is one pass over it, and returns six sums.
    """
    n, k = "CAST(visits AS DOUBLE)", "CAST(misses AS DOUBLE)"
    totals = counts.selectExpr(
        f"sum({n} * members) AS visits", f"sum({k} * members) AS misses", f"sum({k} * ({k} - 1) * members) AS both_missed",
        f"sum(({n} - {k}) * ({n} - {k} - 1) * members) AS both_kept", f"sum({n} * ({n} - 1) * members) AS pairs",
    ).first()
    if not totals.visits or not 0 < totals.misses < totals.visits:
        return None
    rate = totals.misses / totals.visits
    # The likelihood's slope where a + b is endless: not above 0 if misses vary no more than by chance.
    excess = totals.both_missed / rate + totals.both_kept / (1 - rate) - totals.pairs
    if excess <= 1e-9 * totals.pairs:
        return None

    def sums(a: float, b: float) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([likelihood_sums(batch, a, b)], columns=list("uvwxyz"))

        found = counts.mapInPandas(part, ", ".join(f"{c} double" for c in "uvwxyz"))
        return np.array(found.agg(*[F.sum(c) for c in "uvwxyz"]).first())

    total = max(totals.pairs / excess, 0.1)
    a, b = highest_point(sums, rate * total, (1 - rate) * total)
    return None if a + b > LARGEST_TOTAL else (a, b)


def steady_rates(appts: DataFrame, members: dict[str, str] | None = None) -> DataFrame:
    """Each provider's and patient's no-show rate, drawn towards that of all as far as few visits say little.

    ``members`` maps the name of a grain to its id column. Visits are attended or
    missed slots without a forward link; repeated rows count once. A grain's members have chances of a miss
    from one beta distribution, fitted to all of them. A member's own rate is the
    mean of what its visits leave of that distribution, and ``low_rate`` and ``high_rate``
    hold 95% of it. Members with equal counts share their rates, so these are worked out once per pair of counts.
    """
    grains = members or {"provider": "doctor_id", "patient": "patient_id"}
    ids = ", ".join(f"'{grain}', {column}" for grain, column in grains.items())
    per_member = (
        appts.filter("canonical_status = 'attended' OR (canonical_status = 'no_show' AND rescheduled_to_id IS NULL)")
        .selectExpr(
            "appointment_id", "canonical_status = 'no_show' AS missed",
            f"stack({len(grains)}, {ids}) AS (grain, member_id)",
        )
        .filter("member_id IS NOT NULL")
        .distinct()
        .groupBy("grain", "member_id")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if("missed").alias("misses"))
    )
    ensure_checkpoint_dir(appts.sparkSession)
    per_member = per_member.checkpoint()
    counts = per_member.groupBy("grain", "visits", "misses").agg(F.count(F.lit(1)).alias("members")).checkpoint()
    priors = {grain: fit_prior(counts.filter(F.col("grain") == grain)) for grain in grains}
    pooled = {
        r.grain: r.misses / r.visits
        for r in counts.groupBy("grain").agg(
            F.expr("sum(visits * members) AS visits"), F.expr("sum(misses * members) AS misses")
        ).collect()
    }

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grain, rows in batch.groupby("grain"):
                if priors[grain] is None:
                    yield rows.assign(steady_rate=pooled[grain], low_rate=pooled[grain], high_rate=pooled[grain])
                    continue
                a = priors[grain][0] + rows["misses"].to_numpy("f8")
                b = priors[grain][1] + (rows["visits"] - rows["misses"]).to_numpy("f8")
                yield rows.assign(
                    steady_rate=a / (a + b), low_rate=beta_point(0.025, a, b), high_rate=beta_point(0.975, a, b)
                )

    keys = ["grain", "visits", "misses"]
    rates = counts.select(*keys).mapInPandas(
        rate, "grain string, visits long, misses long, steady_rate double, low_rate double, high_rate double"
    )
    return per_member.join(rates, keys).select(
        "grain", "member_id", "visits", "misses", "steady_rate", "low_rate", "high_rate"
    )

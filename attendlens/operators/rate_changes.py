"""Why no-show rates change: other patients and visits, other behaviour, or another way of keying."""

from __future__ import annotations

import datetime as dt
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions.expressions import clean_lower, week_start

FACTORS = ("clinic", "specialty", "appointment_type", "age_band", "hour_of_day")
Period = tuple[dt.datetime, dt.datetime]


def rate_shift_shares(fact: DataFrame, before: Period, after: Period) -> DataFrame:
    """How many points of the no-show rate's change come from each factor's mix, and how many from behaviour.

    For a set of factors, the mixed rate is what the rate would be if each
    combination of their values had kept its rate of ``before`` and only its
    share of visits had changed. A factor's points are its Shapley value: the
    mean change of the mixed rate when it joins, over all orders of joining.
    The rest of the change is behaviour. Periods include their start, not their end.

    The visits are counted once per combination of all factors; the sets of
    factors are then formed from those counts.
    """

    def within(period: Period) -> str:
        start, end = (f"TIMESTAMP_NTZ '{t:%Y-%m-%d %H:%M:%S}'" for t in period)
        return f"scheduled_for >= {start} AND scheduled_for < {end}"

    cells = (
        fact.filter(f"is_intended_visit AND (({within(before)}) OR ({within(after)}))")
        .withColumn("clinic", clean_lower("location"))
        .groupBy(*FACTORS)
        .agg(*[
            F.expr(f"count_if(({within(period)}){more}) AS {name}")
            for period, when in ((before, "before"), (after, "after"))
            for name, more in ((when, ""), (f"missed_{when}", " AND is_true_no_show"))
        ])
    )
    totals = [F.sum(c).alias(c) for c in ("before", "missed_before", "after", "missed_after")]
    sets = (
        cells.cube(*FACTORS).agg(F.grouping_id().alias("left_out"), *totals)
        .groupBy("left_out")
        .agg(
            F.expr("sum(after * missed_before / nullif(before, 0))").alias("known"),
            F.expr("coalesce(sum(after) FILTER (WHERE before = 0), 0)").alias("unknown"), *totals,
        )
        .selectExpr(
            "left_out", f"{len(FACTORS)} - bit_count(left_out) AS size",
            "100 * (coalesce(known, 0) + unknown * missed_before / nullif(before, 0)) / nullif(after, 0) AS mixed_rate",
            "100 * missed_after / nullif(after, 0) AS after_rate",
        )
    )
    n = len(FACTORS)
    orders = ", ".join(f"{factorial(s) * factorial(n - 1 - s) / factorial(n)}D" for s in range(n))
    shares = [
        f"""struct('{factor}' AS factor, mixed_rate * if(shiftright(left_out, {n - 1 - i}) & 1 = 0,
            get(array({orders}), size - 1), -get(array({orders}), size)) AS points)"""
        for i, factor in enumerate(FACTORS)
    ]
    shares.append("struct('behaviour' AS factor, if(left_out = 0, after_rate - mixed_rate, null) AS points)")
    points = sets.select(F.inline(F.expr(f"array({', '.join(shares)})"))).groupBy("factor").agg(F.sum("points").alias("points"))
    names = fact.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, (*FACTORS, "behaviour")))).alias("factor"))
    return names.join(points, "factor", "left")


def cheapest_spans(counts: np.ndarray, penalty: float) -> list[int]:
    """Where to cut the rows of ``counts`` (weeks by statuses) into spans: the first row of each span.

    A span costs the sum of -n ln(n / N) over its statuses, and each cut ``penalty``.
    Equal costs go to fewer cuts, then to the earliest first differing cut.
    """
    def times_log(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    until = np.concatenate([np.zeros((1, counts.shape[1])), counts.cumsum(axis=0)])
    best: list[tuple[float, list[int]]] = [(-penalty, [])]
    for end in range(1, len(until)):
        inside = until[end] - until[:end]
        costs = times_log(inside.sum(axis=1)) - times_log(inside).sum(axis=1) + penalty + [cost for cost, _ in best]
        least = costs.min()
        ties = np.flatnonzero(costs <= least + 1e-9 * max(1.0, abs(least))).tolist()
        starts = min(([*best[start][1], start] for start in ties), key=lambda s: (len(s), s))
        best.append((float(least), starts))
    return best[-1][1]


def rate_change_points(slots: DataFrame, penalty: float | None = None) -> DataFrame:
    """The spans of weeks in which each clinic keyed its statuses in one way, with their no-show rates.

    ``slots`` are staged slots with ``status`` as it was keyed. By default each cut costs half the
    clinic's number of distinct statuses times the logarithm of its number of rows. Only weekly
    counts per status reach the task that cuts a clinic's weeks, however many slots it has.
    """
    weekly = (
        slots.filter("location IS NOT NULL AND scheduled_for IS NOT NULL")
        .groupBy(clean_lower("location").alias("clinic"), week_start("scheduled_for").alias("week"), "status")
        .agg(F.count(F.lit(1)).alias("n"), F.expr("count_if(canonical_status = 'no_show') AS missed"))
    )

    def cut(clinic: pd.DataFrame) -> pd.DataFrame:
        clinic = clinic.assign(status=clinic["status"].map(lambda s: (s is None, s or "")))
        table = clinic.pivot_table(index="week", columns="status", values="n", aggfunc="sum", fill_value=0).sort_index()
        counts = table.to_numpy("f8")
        cost = 0.5 * counts.shape[1] * np.log(counts.sum()) if penalty is None else penalty
        starts = cheapest_spans(counts, cost)
        missed = clinic.groupby("week")["missed"].sum().sort_index().to_numpy()
        rows = [
            (clinic["clinic"].iloc[0], table.index[a], table.index[b - 1], int(counts[a:b].sum()),
             100.0 * missed[a:b].sum() / counts[a:b].sum())
            for a, b in zip(starts, [*starts[1:], len(counts)])
        ]
        return pd.DataFrame(rows, columns=["clinic", "first_week", "last_week", "slots", "no_show_pct"])

    return weekly.groupBy("clinic").applyInPandas(
        cut, "clinic string, first_week timestamp_ntz, last_week timestamp_ntz, slots long, no_show_pct double"
    )

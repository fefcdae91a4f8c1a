"""Filling chairs that cancellations and moves set free with patients who wait for a later visit."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions.expressions import epoch_micros
from attendlens.session import workspace

DAY = 86_400_000_000
_PLACE = ["doctor_id", "appointment_type", "month"]
_VISIT = "doctor_id long, appointment_type string, month int, last_month int, id long, patient_id long, since long, at long"


def _month(column: str) -> str:
    return f"CAST(year({column}) * 12 + month({column}) AS INT)"


def _seat(chairs: list[tuple], visits: list[tuple]) -> Iterator[int | None]:
    """The chair that each visit takes, first come, first served; both lists are in their own order.

    A chair (id, patient, since when free, time) that was set free before a
    visit was booked suits no later one either, so it is passed for good.
    """
    taken, first = [False] * len(chairs), 0
    for _, patient, booked, at in visits:
        while first < len(chairs) and (taken[first] or chairs[first][2] < booked):
            first += 1
        found = None
        for i in range(first, len(chairs)):
            chair, owner, free, chair_at = chairs[i]
            if chair_at >= at:
                break
            if not taken[i] and free >= booked and owner != patient:
                taken[i], found = True, chair
                break
        yield found


def _seat_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_seat`` for every provider, type and month, whose rows arrive together: chairs first."""
    rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch.columns)))
    found = []
    for place, group in groupby(rows, key=lambda row: row[:3]):
        chairs, visits = [], []
        for _, _, _, last_month, is_visit, _, id_, patient, since, at in group:
            (visits if is_visit else chairs).append((last_month, id_, patient, since, at))
        seats = _seat([c[1:] for c in chairs], [v[1:] for v in visits])
        found += [(*place, *visit, chair) for visit, chair in zip(visits, seats)]
        if len(found) > 50_000:
            yield _seated(found)
            found = []
    yield _seated(found)


def _seated(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[*_PLACE, "last_month", "id", "patient_id", "since", "at", "chair_id"])
    return frame.astype({"chair_id": "Int64"})


def backfill_assignments(slots: DataFrame, walk_ins: DataFrame) -> DataFrame:
    """One row per chair set free before its time, with the waiting visit that could take it.

    ``slots`` are staged slots, one row each, with ``loaded_at``. Visits choose
    in the order of their booking; each takes the earliest chair of its
    provider and type that was set free after the booking and lies before the
    visit. Ids break ties. Visits of ``walk_ins`` don't choose.

    A visit first asks for the chairs of the month of its booking and, if all
    that suit are refused, for those of the next. A month with newcomers is
    dealt out anew, and whoever then loses a chair moves on as well. No order
    of offers changes who ends up where, so all months are dealt out at once,
    and even a provider with very many slots is spread over tasks.
    """
    spark = slots.sparkSession
    folder = workspace(spark, "backfill")
    # Chairs and waiting visits are written once, so that finding each slot's last row isn't done for both.
    slots.withColumns({
        "is_chair": F.expr("coalesce(raw_status IN ('cancelled', 'rescheduled') AND loaded_at < scheduled_for, false)"),
        "is_waiting": F.expr(
            "coalesce((canonical_status = 'attended' OR (canonical_status = 'no_show' AND rescheduled_to_id IS NULL))"
            " AND booked_at < scheduled_for, false)"
        ),
    }).filter("is_chair OR is_waiting").select(
        F.col("appointment_id").alias("id"), "doctor_id", "appointment_type", "patient_id", "scheduled_for", "booked_at",
        "loaded_at", "is_chair", "is_waiting",
    ).write.parquet(f"{folder}/slots")
    slots = spark.read.parquet(f"{folder}/slots")
    chairs = slots.filter("is_chair").select(
        "doctor_id", "appointment_type", F.expr(f"{_month('scheduled_for')} AS month"),
        F.lit(0).alias("last_month"), F.lit(False).alias("is_visit"), epoch_micros("scheduled_for").alias("turn"),
        "id", "patient_id", epoch_micros("loaded_at").alias("since"), epoch_micros("scheduled_for").alias("at"), "scheduled_for",
    )
    offered = chairs.drop("scheduled_for").dropna(subset=["doctor_id", "appointment_type", "patient_id"])
    visits = (
        slots.filter("is_waiting")
        .dropna(subset=["doctor_id", "appointment_type", "patient_id"])
        .join(walk_ins, "patient_id", "left_anti")
        .select(
            "doctor_id", "appointment_type", F.expr(f"{_month('booked_at')} AS month"),
            F.expr(f"{_month('scheduled_for')} AS last_month"), "id", "patient_id",
            epoch_micros("booked_at").alias("since"), epoch_micros("scheduled_for").alias("at"),
        )
    )
    for turn in count():
        asking = visits.select(
            *_PLACE, "last_month", F.lit(True).alias("is_visit"), F.col("since").alias("turn"), "id", "patient_id", "since", "at"
        )
        offered.unionByName(asking).repartition(*_PLACE).sortWithinPartitions(*_PLACE, "is_visit", "turn", "id").mapInPandas(
            _seat_all, f"{_VISIT}, chair_id long"
        ).write.parquet(f"{folder}/{turn}")
        seated = spark.read.parquet(f"{folder}/{turn}")
        moves_on = "chair_id IS NULL AND month < last_month"
        if seated.filter(moves_on).isEmpty():
            break
        # Visits without a chair in their last month are done: they hold nothing that others could want.
        visits = seated.filter(f"chair_id IS NOT NULL OR {moves_on}").withColumn(
            "month", F.expr(f"if({moves_on}, month + 1, month)")
        ).drop("chair_id")
    takers = seated.filter("chair_id IS NOT NULL").select(
        "chair_id", F.col("id").alias("visit_id"), F.col("patient_id").alias("taker"), F.col("at").alias("visit_at")
    )
    return chairs.withColumnRenamed("id", "chair_id").join(takers, "chair_id", "left").select(
        "chair_id", "doctor_id", "scheduled_for", "visit_id", F.col("taker").alias("patient_id"),
        F.expr(f"(visit_at - at) / {DAY}D").alias("days_earlier"),
    )

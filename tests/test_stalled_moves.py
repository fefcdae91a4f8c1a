"""Alerts on moved slots whose new slot doesn't arrive in time."""

from __future__ import annotations

import datetime as dt

from attendlens.sources.feeds import APPOINTMENTS
from attendlens.streaming.stalled_moves import raised_alerts, start_stalled_move_alerts

FIRST = dt.datetime(2024, 3, 1, 5)


def slot(slot_id, patient, day, status="rescheduled", to=None, back=None):
    values = dict.fromkeys(APPOINTMENTS.fieldNames())
    values |= {
        "appointment_id": slot_id, "patient_id": patient, "status": status, "rescheduled_to_id": to,
        "rescheduled_from_id": back, "loaded_at": FIRST + dt.timedelta(days=day),
    }
    return tuple(values.values())


# Made-up slots, in load order; a move waits ten days for its new slot.
BATCHES = [
    [
        slot(1, 7, 0, " Rescheduled "),  # nothing follows
        slot(1, 7, 0, " Rescheduled "),  # sent twice
        slot(2, 7, 0, to=20),  # the new slot comes on the last day
        slot(3, 7, 0),  # named by its new slot only
        slot(4, 7, 0, to=40),  # the new slot comes a day late
        slot(5, 7, 0, to=50),  # the new slot has another patient
        slot(6, None, 0, to=60),  # no patient
        slot(60, None, 0, "attended", back=6),
        slot(8, 7, 0, to=8, back=8),  # points to itself
        slot(9, 7, 1, to=3),  # the new slot was loaded before
    ],
    [slot(30, 7, 1, "attended", back=3), slot(50, 8, 1, "attended", back=5), slot(10, 7, 1)],
    [slot(20, 7, 10, "attended")],
    [slot(40, 7, 11, "attended", back=4)],
]


def test_moves_stall_unless_a_link_is_answered_in_time(spark, scratch_dir):
    folders = [f"{scratch_dir}/{name}" for name in ("landing", "checkpoint", "alerts")]
    found = []
    for rows in BATCHES:
        spark.createDataFrame(rows, APPOINTMENTS).coalesce(1).write.mode("append").parquet(folders[0])
        query = start_stalled_move_alerts(spark, *folders, wait_days=10)
        query.processAllAvailable()
        query.stop()
        found.append(sorted(r.appointment_id for r in raised_alerts(spark, folders[2]).collect()))
    # Slot 10 is due on the day of the newest load, so not yet late.
    assert found == [[], [], [], [1, 4, 5, 6, 8]]
    assert {r.alert_at for r in raised_alerts(spark, folders[2]).collect()} == {FIRST + dt.timedelta(days=10)}


def test_waiting_moves_take_no_memory(spark, scratch_dir):
    folders = [f"{scratch_dir}/{name}" for name in ("landing", "checkpoint", "alerts")]
    spark.createDataFrame(BATCHES[0], APPOINTMENTS).write.parquet(folders[0])
    query = start_stalled_move_alerts(spark, *folders, wait_days=10)
    query.processAllAvailable()
    query.stop()
    read = [p for p in query.recentProgress if p["numInputRows"]]
    assert read and all(not p["stateOperators"] for p in read)

"""Reschedule links: one-hop validation, link integrity and double submissions.

A move books a new slot. The old slot points forward with
``rescheduled_to_id`` and the new one back with ``rescheduled_from_id``.
These operators check those pointers with equi-joins on the slot id, so every
step is a hash-partitioned shuffle join rather than a per-row lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.functions.expressions import clean_lower, count_where, month_start, percent
from attendlens.functions import rules as R
from attendlens.functions.sql import pct as pct_sql

def validate_links(
    df: DataFrame,
    id_col: str = "appointment_id",
    to_col: str = "rescheduled_to_id",
    from_col: str = "rescheduled_from_id",
    entity_col: str = "patient_id",
    origins: str = "is_confirmed_reschedule_origin",
    targets_from: DataFrame | None = None,
) -> DataFrame:
    """One-hop validation of forward links between rows of one table.

    Each origin row (``origins`` is a boolean column or SQL condition) is
    matched to every row whose ``id_col`` equals its ``to_col``, whose
    ``entity_col`` equals its own (NULL never matches) and whose ``from_col``
    is set; one row per match, or one row when nothing matches. The link
    validates when the match points back at the origin. Columns come out as
    ``origin_id``, ``target_id``, ``entity``, ``_matched`` and the chain
    flags, plus the two rows' own columns prefixed ``o_`` and ``t_`` for
    ``scheduled_for``-style payloads the caller keeps. Works for any table
    with forward and backward pointers (bookings, deliveries, tickets).
    """
    source = targets_from if targets_from is not None else df
    o = df.filter(origins).select(
        F.col(id_col).alias("origin_id"), F.col(entity_col).alias("entity"), F.col(to_col).alias("target_id"),
        F.struct(*[F.col(c) for c in df.columns]).alias("o"),
    )
    t = source.filter(F.col(from_col).isNotNull()).select(
        F.col(id_col).alias("_t_id"), F.col(entity_col).alias("_t_entity"), F.col(from_col).alias("_t_from"),
        F.lit(True).alias("_matched"), F.struct(*[F.col(c) for c in source.columns]).alias("t"),
    )
    joined = o.join(t, F.expr("target_id = _t_id AND entity = _t_entity"), "left")
    return joined.selectExpr(
        "origin_id", "target_id", "entity", "o", "t", "_matched",
        *[f"{expr} AS {name}" for name, expr in R.chain_flags("_matched", "_t_from", "origin_id").items()],
    )


def reschedule_chains(appts: DataFrame, targets_from: DataFrame | None = None) -> DataFrame:
    """One row per slot keyed as rescheduled, saying whether its forward link holds.

    Confirmed origins (status rescheduled with a forward link) are matched to
    every target row with that id and the same patient; the link validates when
    the target points back at the origin. Slots keyed rescheduled without a
    forward link get a ``status_only_mismatch`` row, broken by definition.
    Targets come from ``targets_from`` when given (all slots seen so far,
    while ``appts`` holds only the slots being refreshed).
    """
    slim = ["appointment_id", "patient_id", "scheduled_for", "canonical_status", "rescheduled_to_id",
            "rescheduled_from_id", "has_rescheduled_status"]
    # Slots without a forward link match nothing, so one pass serves both roles.
    return validate_links(
        appts.select(*slim),
        origins="has_rescheduled_status",
        targets_from=(targets_from.select(*slim) if targets_from is not None else None),
    ).selectExpr(
        "origin_id AS appointment_id",
        "target_id AS target_appointment_id",
        "entity AS patient_id",
        "o.scheduled_for AS original_scheduled_for",
        "t.scheduled_for AS target_scheduled_for",
        "t.canonical_status AS target_status",
        "is_chain_validated",
        "is_broken_chain",
        "if(target_id IS NULL, 'status_only_mismatch', 'reschedule_origin') AS chain_role",
    )


def classify_links(appts: DataFrame) -> DataFrame:
    """Forward (``fwd``) and backward (``bwd``) links with their class and how many rows hold them (``n``).

    A link is dangling when its id matches no slot, cross-patient when it
    matches only slots of another (or no) patient, non-reciprocal when a
    same-patient slot matches but none points back, and valid otherwise.
    Equal links are counted before they meet their targets and each is
    classed once, so neither repeated rows nor repeated targets multiply.
    Every location and status has one more row, without a direction.
    """
    links = (
        appts.selectExpr(
            "location", "raw_status",
            """stack(3, 'fwd', appointment_id, patient_id, rescheduled_to_id,
                'bwd', appointment_id, patient_id, rescheduled_from_id,
                NULL, NULL, NULL, NULL) AS (dir, appointment_id, patient_id, _target)""",
        )
        .filter("dir IS NULL OR _target IS NOT NULL")
        .groupBy("location", "raw_status", "dir", "appointment_id", "patient_id", "_target")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    targets = appts.selectExpr(
        "appointment_id AS _t_id", "patient_id AS _t_patient", "rescheduled_to_id AS _t_to", "rescheduled_from_id AS _t_from"
    )
    return (
        links.join(targets, F.expr("_target = _t_id"), "left")
        .groupBy(*links.columns)
        .agg(
            F.expr("count(_t_id) > 0 AS _exists"),
            F.expr("coalesce(bool_or(patient_id = _t_patient), false) AS _same_patient"),
            F.expr(
                "coalesce(bool_or(patient_id = _t_patient AND if(dir = 'fwd', _t_from, _t_to) = appointment_id), false) "
                "AS _reciprocal"
            ),
        )
        .selectExpr(
            "location",
            "raw_status",
            "dir",
            "n",
            "CASE WHEN NOT _exists THEN 'dangling' WHEN NOT _same_patient THEN 'cross_patient' "
            "WHEN NOT _reciprocal THEN 'non_reciprocal' ELSE 'valid' END AS cls",
        )
    )


def link_integrity(appts: DataFrame) -> DataFrame:
    """Forward and backward link reliability per location and keyed status, zeros where there are no links."""
    counts = []
    for direction, total in (("fwd", "forward_links"), ("bwd", "backward_links")):
        counts.append(F.expr(f"coalesce(sum(n) FILTER (WHERE dir = '{direction}'), 0) AS {total}"))
        for cls in ("valid", "dangling", "cross_patient", "non_reciprocal"):
            counts.append(
                F.expr(f"coalesce(sum(n) FILTER (WHERE dir = '{direction}' AND cls = '{cls}'), 0) AS {direction}_{cls}")
            )
    return (
        classify_links(appts)
        .groupBy("location", "raw_status")
        .agg(*counts)
        .selectExpr("*", f"{pct_sql('fwd_valid + bwd_valid', 'forward_links + backward_links')} AS valid_link_pct")
    )


def duplicate_slots(appts: DataFrame) -> DataFrame:
    """Double submissions: distinct ids sharing patient, doctor, location, type and time.

    Groups are found with one aggregation (NULLs group together), so even a
    group holding a large share of the feed is combined map-side before the
    shuffle; ids are then joined back to their group's keeper.
    """
    detail = ["patient_id", "doctor_id", "location", "appointment_type", "scheduled_for"]
    slots = appts.select("appointment_id", *detail).distinct()
    groups = (
        slots.groupBy(*detail)
        .agg(
            F.min("appointment_id").alias("keeper_id"),
            F.count("appointment_id").alias("group_size"),
        )
        .filter(F.col("group_size") >= 2)
    )
    cond = None
    for c in detail:
        term = slots[c].eqNullSafe(groups[c])
        cond = term if cond is None else cond & term
    return slots.join(groups, cond, "inner").select(
        slots.appointment_id,
        groups.keeper_id,
        (slots.appointment_id == groups.keeper_id).alias("is_keeper"),
        groups.group_size.cast(T.LongType()).alias("group_size"),
    )


def status_keying_profile(raw_appts: DataFrame) -> DataFrame:
    """How each clinic keys statuses, as raw text, with the status-only mapping."""
    from attendlens.functions import policy as P
    from attendlens.functions.expressions import clean_lower

    r = clean_lower("status")
    mapped = (
        F.when(r == "attended", "attended")
        .when(r.isin(*P.NO_SHOW_SPELLINGS), "no_show")
        .when(r == "cancelled", "cancelled")
        .when(r == "rescheduled", "rescheduled")
        .otherwise("flagged_dq")
    )
    return (
        raw_appts.groupBy("location", "status")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("canonical_status", mapped)
    )


def cancel_reason_null_rate(appts: DataFrame) -> DataFrame:
    """Share of cancelled slots without a cancel reason, per location and month."""
    return (
        appts.filter(F.col("raw_status") == "cancelled")
        .groupBy("location", month_start("scheduled_for").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("cancelled_count"),
            count_where(F.col("cancel_reason").isNull()).alias("null_reason_count"),
        )
        .withColumn("null_reason_pct", percent("null_reason_count", "cancelled_count"))
    )


def reschedule_lead_shift(appts: DataFrame) -> DataFrame:
    """How far validated moves shift the visit, per clinic location and type.

    A move is a confirmed origin whose forward link reaches a same-patient
    target that points back. The shift is the target's scheduled time minus
    the origin's, in days; moves to an earlier time count separately. Rows that were sent twice
    count once.
    """
    origins = appts.filter("is_confirmed_reschedule_origin").selectExpr(
        "appointment_id", "patient_id", "location", "appointment_type", "scheduled_for AS _from_time",
        "rescheduled_to_id AS _target",
    ).distinct()
    targets = appts.filter("is_reschedule_target").selectExpr(
        "appointment_id AS _t_id", "patient_id AS _t_patient", "rescheduled_from_id AS _t_from",
        "scheduled_for AS _to_time",
    ).distinct()
    moves = origins.join(
        targets, F.expr("_target = _t_id AND patient_id = _t_patient AND _t_from = appointment_id"), "inner"
    ).selectExpr(
        "location", "appointment_type",
        "timestampdiff(MICROSECOND, _from_time, _to_time) / 86400000000.0 AS shift_days",
    )
    return moves.groupBy("location", "appointment_type").agg(
        F.expr("count(1) AS validated_moves"),
        F.expr("avg(shift_days) AS avg_shift_days"),
        F.expr("max(shift_days) AS max_shift_days"),
        F.expr("count_if(shift_days < 0) AS moved_earlier"),
    )


#: Canonical statuses that a moved visit may carry.
MAY_HAVE_MOVED = ("no_show", "rescheduled", "flagged_dq")


def relink_moves(slots: DataFrame, walk_ins: DataFrame, load_lag_hours: int = 30) -> DataFrame:
    """Where visits that look missed or unclear were moved to: by their links, and without them.

    ``slots`` are staged slots, one row each, with ``loaded_at``. A move books the
    new slot before the old one is due, for the same clinic and type, and the old
    slot comes again with the next daily load, at most ``load_lag_hours`` later. So the
    proposal is a slot of the patient that was booked in the hours before the
    old slot's last load. With several, the same provider goes first, then the slot booked last;
    a pair counts if each is the other's first choice, so no slot is proposed twice.
    """
    slots = slots.filter("patient_id IS NOT NULL").join(walk_ins, "patient_id", "left_anti")
    visits = slots.filter(F.col("canonical_status").isin(*MAY_HAVE_MOVED))
    linked = slots.filter("appointment_id <> rescheduled_from_id").selectExpr(
        "rescheduled_from_id AS appointment_id", "patient_id", "appointment_id AS rescheduled_to_id",
        "appointment_id AS linked_target_id",
    )
    same = ["patient_id", "clinic", "appointment_type", "booked_on"]
    old = visits.withColumn("clinic", clean_lower("location")).withColumn(
        "since", F.expr(f"loaded_at - INTERVAL {load_lag_hours} HOURS")
    ).select(
        "appointment_id", "doctor_id", "scheduled_for", "since", "loaded_at", *same[:3],
        F.explode(F.expr("sequence(CAST(since AS DATE), CAST(loaded_at AS DATE))")).alias("booked_on"),
    )
    new = slots.select(
        F.col("appointment_id").alias("new_id"), F.col("doctor_id").alias("new_doctor"), "booked_at", "patient_id",
        clean_lower("location").alias("clinic"), "appointment_type", F.col("booked_at").cast("date").alias("booked_on"),
    )
    proposed = (
        old.join(new, same)
        .filter("new_id <> appointment_id AND booked_at >= since AND booked_at <= loaded_at AND booked_at < scheduled_for")
        .withColumn("wait", F.expr("struct(NOT (doctor_id <=> new_doctor), loaded_at - booked_at)"))
        .withColumn("first_new", F.min(F.struct("wait", "new_id")).over(Window.partitionBy("appointment_id")))
        .withColumn("first_old", F.min(F.struct("wait", "appointment_id")).over(Window.partitionBy("new_id")))
        .filter("first_new.new_id = new_id AND first_old.appointment_id = appointment_id")
        .select("appointment_id", F.col("new_id").alias("proposed_target_id"))
    )
    return (
        visits.join(linked, ["appointment_id", "patient_id", "rescheduled_to_id"], "left")
        .join(proposed, "appointment_id", "left")
        .select("appointment_id", "linked_target_id", "proposed_target_id")
    )

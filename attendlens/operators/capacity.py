"""How well the clinics' bookable time is used, and how far it can be overbooked."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendlens.functions.expressions import clean_lower, epoch_micros, week_start


def settled_visits(appts: DataFrame) -> DataFrame:
    """Staged slots that were attended or missed (no-shows that weren't moved), each once.

    ``outcome`` is attended or missed; ``clinic`` is the location, trimmed and in lower case.
    """
    return appts.filter(
        "canonical_status = 'attended' OR (canonical_status = 'no_show' AND rescheduled_to_id IS NULL)"
    ).selectExpr(
        "appointment_id", "patient_id", "scheduled_for", "lower(trim(location)) AS clinic",
        "if(canonical_status = 'attended', 'attended', 'missed') AS outcome",
    ).distinct()


def provider_utilisation(places: DataFrame, appts: DataFrame, doctors: DataFrame) -> DataFrame:
    """Hours that each provider offered, had booked, saw attended and kept open, per week.

    A place is open without a booking, or if all rows of its booking say
    cancelled or rescheduled; a booking that the scheduling feed lacks counts
    as booked. Bookings become one row each before they meet the places.
    """
    status = clean_lower("status")
    bookings = appts.groupBy("appointment_id").agg(
        F.bool_and(F.coalesce(status.isin("cancelled", "rescheduled"), F.lit(False))).alias("is_given_up"),
        F.bool_or(F.coalesce(status == "attended", F.lit(False))).alias("is_attended"),
    )
    inactive = doctors.filter("NOT is_active").select("doctor_id", F.lit(True).alias("is_inactive")).distinct()

    def hours(condition: str) -> Column:
        return F.expr(f"coalesce(sum(length_minutes) FILTER (WHERE {condition}), 0) / 60.0D")

    is_open = "(appointment_id IS NULL OR coalesce(is_given_up, false))"
    weekly = (
        places.distinct()
        .join(bookings, "appointment_id", "left")
        .groupBy("doctor_id", week_start("starts_at").alias("week"))
        .agg(
            hours("true").alias("offered_hours"),
            hours(f"NOT {is_open}").alias("booked_hours"),
            hours("is_attended").alias("attended_hours"),
            hours(is_open).alias("open_hours"),
        )
    )
    return weekly.join(inactive, "doctor_id", "left").select(
        "doctor_id", "week", F.coalesce("is_inactive", F.lit(False)).alias("is_inactive"),
        "offered_hours", "booked_hours", "attended_hours", "open_hours",
    )


def extra_bookings(typical: int, show_rate: float, max_risk: float) -> int | None:
    """The most patients to book beyond ``typical`` while more than ``typical`` turn up with at most ``max_risk``.

    Patients are booked one by one until ``typical + 1`` would turn up; how
    many that takes follows a negative binomial distribution, whose terms are
    added up to the risk. None if nobody ever turns up.
    """
    if show_rate <= 0:
        return None
    log_term, risk, extra = (typical + 1) * math.log(show_rate), 0.0, 0
    while (risk := risk + math.exp(log_term)) <= max_risk:
        extra += 1
        log_term += math.log((typical + extra) / extra) + math.log1p(-show_rate)
    return extra


def overbooking_plan(appts: DataFrame, max_risk: float = 0.05) -> DataFrame:
    """How many patients to book beyond the usual number, per clinic, weekday and half-day.

    Each patient is taken to turn up independently, at the rate seen in that session.
    """
    if not 0 <= max_risk < 1:
        raise ValueError("max_risk must be at least 0 and below 1")

    @F.pandas_udf("long")
    def extra(typical: pd.Series, show_rate: pd.Series) -> pd.Series:
        return pd.Series([extra_bookings(t, p, max_risk) for t, p in zip(typical, show_rate)], dtype="Int64")

    sessions = (
        settled_visits(appts.filter("location IS NOT NULL AND scheduled_for IS NOT NULL"))
        .select("appointment_id", "clinic", "scheduled_for", "outcome")
        .distinct()
        .groupBy(
            "clinic",
            F.expr("CAST(dayofweek(scheduled_for) - 1 AS INT) AS day_of_week"),
            F.expr("if(hour(scheduled_for) < 12, 'am', 'pm') AS half_day"),
        )
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.expr("count_if(outcome = 'attended') / count(1) AS show_rate"),
            F.expr("count(DISTINCT CAST(scheduled_for AS DATE)) AS dates"),
        )
    )
    return sessions.withColumn("typical_bookings", F.expr("(2 * visits + dates) div (2 * dates)")).select(
        "clinic", "day_of_week", "half_day", "visits", "show_rate", "typical_bookings",
        extra("typical_bookings", "show_rate").alias("extra_bookings"),
    )


DAY = 86_400_000_000


def provider_overlaps(places: DataFrame) -> DataFrame:
    """Places that share time with others of the same provider, and how many of those are booked.

    No pair is formed. The places that overlap one are those that start before
    it ends, less those that end by its start, less itself. So running counts
    of starts and ends are enough. They run within a day and are carried on
    from day to day, so a provider's whole schedule never has to pass one task.
    """
    spans = places.distinct().filter("doctor_id IS NOT NULL AND length_minutes > 0 AND starts_at IS NOT NULL").select(
        "place_id", "doctor_id", "starts_at", F.expr("int(appointment_id IS NOT NULL) AS booked"),
        epoch_micros("starts_at").alias("start"), "length_minutes",
    ).withColumn("end", F.expr("start + length_minutes * 60000000L"))
    events = spans.select(
        "doctor_id", F.inline(F.expr("array(struct(start AS at, 1 AS s, booked AS sb, 0 AS e, 0 AS eb),"
                                     " struct(end AS at, 0 AS s, 0 AS sb, 1 AS e, booked AS eb))"))
    ).groupBy("doctor_id", "at").agg(*[F.sum(c).alias(c) for c in ("s", "sb", "e", "eb")]).withColumn(
        "day", F.expr(f"at div {DAY}")
    )
    earlier_days = Window.partitionBy("doctor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("doctor_id", "day").agg(*[F.sum(c).alias(c) for c in ("s", "sb", "e", "eb")]).select(
        "doctor_id", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_past") for c in ("s", "sb", "e", "eb")]
    )
    that_day = Window.partitionBy("doctor_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = events.select(
        "doctor_id", "day", "at", *[F.sum(c).over(that_day).alias(c) for c in ("e", "eb")],
        *[(F.sum(c).over(that_day) - F.col(c)).alias(c) for c in ("s", "sb")],
    ).join(days, ["doctor_id", "day"])
    begun = running.selectExpr("doctor_id", "at AS end", "s + s_past AS begun", "sb + sb_past AS begun_booked")
    over = running.selectExpr("doctor_id", "at AS start", "e + e_past AS over", "eb + eb_past AS over_booked")
    return (
        spans.join(begun, ["doctor_id", "end"]).join(over, ["doctor_id", "start"])
        .selectExpr(
            "place_id", "doctor_id", "starts_at", "begun - over - 1 AS overlapping_places",
            "begun_booked - over_booked - booked AS overlapping_booked",
        )
        .filter("overlapping_places > 0")
    )

"""Jobs: each takes ``(spark, feed_root)``, reads the feeds under that folder
and returns the job's result as a DataFrame. Jobs that publish a table write it when called.

``feed_root`` holds one Parquet dataset per feed: ``patients``, ``doctors``,
``appointments``, ``billing_lines``, ``review_decisions``,
``confirmed_ledger`` and ``provider_slots`` (``<feed_root>/<name>.parquet``). Jobs that depend on
the run time take ``as_of`` (default: the 06:00 daily run after the last load).
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.functions import policy as P
from attendlens.operators import billing as billing_ops
from attendlens.operators import backfill, capacity, checks, extract, links, marts, rate_changes, returns, review, roster
from attendlens.operators import shared_patients as shared
from attendlens.operators import steady_rates as steady, subgroups
from attendlens.operators.facts import billing_signals as billing_signals_op
from attendlens.plans.feeds import DEFAULT_AS_OF, StagedFeeds
from attendlens.operators.staging import latest_slots, stage_appointments as stage_slots
from attendlens.plans.publish import replace_table
from attendlens.session import workspace

# ---------------------------------------------------------------- staging


def stage_patients(spark: SparkSession, root: str) -> DataFrame:
    """Staged patient feed: case-folded attributes and an age band."""
    return StagedFeeds(spark, root).patients


def stage_doctors(spark: SparkSession, root: str) -> DataFrame:
    """Staged provider roster with the inactive flag."""
    return StagedFeeds(spark, root).doctors


def stage_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Staged slots: canonical status and the four reschedule flags."""
    return StagedFeeds(spark, root).appointments


def stage_billing(spark: SparkSession, root: str) -> DataFrame:
    """Staged billing lines with line-type and cross-month flags."""
    return StagedFeeds(spark, root).billing


# ---------------------------------------------------------- intermediates


def billing_signals(spark: SparkSession, root: str) -> DataFrame:
    """Per-appointment billing roll-up."""
    return billing_signals_op(StagedFeeds(spark, root).billing)


def reschedule_chains(spark: SparkSession, root: str) -> DataFrame:
    """One-hop validation of reschedule links."""
    return links.reschedule_chains(StagedFeeds(spark, root).appointments)


def fact_appointments(spark: SparkSession, root: str) -> DataFrame:
    """The slot-grain appointment fact, published as a table that each run replaces."""
    return replace_table(StagedFeeds(spark, root).fact, "fact_appointments")


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Hashed key per distinct slot id."""
    return roster.surrogate_keys(StagedFeeds(spark, root).raw("appointments"))


# ------------------------------------------------------------------ marts


def no_show_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts and rates per location, specialty and type, published as a table that each run replaces."""
    by_month = marts.no_show_by_month(StagedFeeds(spark, root).fact)
    return marts.in_report_order(replace_table(by_month, "no_show_by_month"))


def patient_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per-patient counts, rates and risk tier."""
    return marts.patient_engagement(StagedFeeds(spark, root).fact)


def reconciliation_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Naive-to-true no-show rate bridge."""
    return marts.reconciliation_bridge(StagedFeeds(spark, root).fact)


def additive_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Bridge steps that sum exactly to the true rate."""
    return marts.additive_bridge(StagedFeeds(spark, root).fact)


def documented_policy(spark: SparkSession, root: str) -> DataFrame:
    """Rates under the written policy (one-sided signals flagged)."""
    return marts.documented_policy(StagedFeeds(spark, root).fact)


def patient_month_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement at patient-month grain."""
    return marts.patient_month_engagement(StagedFeeds(spark, root).fact)


def no_show_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """True no-show rate per provider and month."""
    return marts.no_show_by_provider(StagedFeeds(spark, root).fact)


def no_show_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """True no-show rate by weekday and hour."""
    return marts.no_show_by_weekday_hour(StagedFeeds(spark, root).fact)


def no_show_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """True no-show rate by booking lead time."""
    return marts.no_show_by_lead_time(StagedFeeds(spark, root).fact)


def no_show_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """True no-show rate by age band, plan and sex."""
    return marts.no_show_by_segment(StagedFeeds(spark, root).fact)


def clinic_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month rate change per location."""
    return marts.clinic_rate_trend(StagedFeeds(spark, root).fact)


# ----------------------------------------------------------------- review


def review_queue(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily review queue, published as a table that each run replaces."""
    return replace_table(review.review_queue(StagedFeeds(spark, root).queue_facts, as_of), "review_queue")


def confirmed_reviews(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Queue rows with their chosen reviewer decision."""
    feeds = StagedFeeds(spark, root)
    queue = review.review_queue(feeds.queue_facts, as_of)
    return review.confirmed_reviews(queue, review.choose_decisions(feeds.decisions, None, as_of))


def ledger_append(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows this run would append to the confirmed ledger (see ``plans.ledger``)."""
    feeds = StagedFeeds(spark, root)
    queue = review.review_queue(feeds.queue_facts, as_of)
    chosen = review.choose_decisions(feeds.decisions, queue, as_of)
    return review.ledger_additions(chosen, feeds.ledger, as_of)


def apply_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """The fact corrected with the ledger's decisions."""
    feeds = StagedFeeds(spark, root)
    return review.apply_confirmations(feeds.fact, feeds.ledger)


def open_queue(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Queued slots the ledger has not resolved."""
    feeds = StagedFeeds(spark, root)
    return review.open_queue(review.review_queue(feeds.queue_facts, as_of), feeds.ledger, as_of)


def queue_aging(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open backlog by reason and age band."""
    return review.queue_aging(open_queue(spark, root, as_of))


def reviewer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Decisions per reviewer and week."""
    return review.reviewer_workload(StagedFeeds(spark, root).decisions)


def billing_hint_agreement(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Agreement of the billing hint with reviewer decisions."""
    return review.billing_hint_agreement(confirmed_reviews(spark, root, as_of))


def review_audit_sample(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 20, seed: int = 7
) -> DataFrame:
    """Stratified sample of queued slots for a second review."""
    return review.review_audit_sample(review.review_queue(StagedFeeds(spark, root).queue_facts, as_of), k, seed)


# ------------------------------------------------------------------ links


def link_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Reliability of reschedule links per location and keyed status."""
    return links.link_integrity(StagedFeeds(spark, root).appointments)


def cancel_reason_null_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of cancellations without a reason per location and month."""
    return links.cancel_reason_null_rate(StagedFeeds(spark, root).appointments)


def duplicate_slots(spark: SparkSession, root: str) -> DataFrame:
    """Double submissions with their keeper id."""
    return links.duplicate_slots(StagedFeeds(spark, root).appointments)


def status_keying_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw status spellings per clinic and their mapping."""
    return links.status_keying_profile(StagedFeeds(spark, root).raw("appointments"))


# ---------------------------------------------------------------- billing


def late_claim_postings(spark: SparkSession, root: str) -> DataFrame:
    """Billed lines by service month against posting month."""
    return billing_ops.late_claim_postings(StagedFeeds(spark, root).billing)


def orphan_billing(spark: SparkSession, root: str) -> DataFrame:
    """Billed lines without a scheduled slot, per service month."""
    feeds = StagedFeeds(spark, root)
    return billing_ops.orphan_billing(feeds.billing, feeds.raw("appointments"))


def billing_status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Slots whose billing contradicts the final status."""
    return billing_ops.billing_status_conflicts(StagedFeeds(spark, root).fact)


# ----------------------------------------------------------------- roster


def patient_roster_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One current record per patient."""
    return roster.patient_roster_dedup(StagedFeeds(spark, root).patients)


def inactive_provider_activity(spark: SparkSession, root: str) -> DataFrame:
    """Slot volume of providers flagged inactive."""
    feeds = StagedFeeds(spark, root)
    return roster.inactive_provider_activity(feeds.doctors, feeds.raw("appointments"))


# ----------------------------------------------------------------- checks


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids occurring more than once in the staged patients."""
    return checks.check_unique(StagedFeeds(spark, root).patients, "patient_id")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged patients without a birth year."""
    return checks.check_not_null(StagedFeeds(spark, root).patients, "birth_year")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw statuses outside the seven canonical statuses."""
    return checks.check_accepted_values(
        StagedFeeds(spark, root).appointments, "raw_status", P.CANONICAL_STATUSES
    )


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose patient is not in the patient feed."""
    feeds = StagedFeeds(spark, root)
    return checks.check_relationship(feeds.fact, "patient_id", feeds.patients, "patient_id").select(
        "appointment_id", "patient_id"
    )


def check_origins_not_intended(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed origins counted as intended visits."""
    return checks.check_origins_not_intended(StagedFeeds(spark, root).fact)


def check_no_show_unlinked(spark: SparkSession, root: str) -> DataFrame:
    """True no-shows with a forward link."""
    return checks.check_no_show_unlinked(StagedFeeds(spark, root).fact)


def check_queue_ties_out(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bridge flagged count against the queue size."""
    feeds = StagedFeeds(spark, root)
    return checks.check_queue_ties_out(
        marts.reconciliation_bridge(feeds.fact), review.review_queue(feeds.queue_facts, as_of)
    )


def check_ledger_not_shrunk(spark: SparkSession, root: str) -> DataFrame:
    """Guard run on a rebuilt ledger that lost its smallest slot id.

    The rebuilt ledger stands in for a faulty rewrite, so the guard has a
    loss to report on the real ledger.
    """
    ledger = StagedFeeds(spark, root).ledger
    smallest = ledger.agg(F.min("appointment_id").alias("_min"))
    rebuilt = ledger.join(F.broadcast(smallest), ledger.appointment_id == smallest._min, "left_anti")
    return checks.check_ledger_not_shrunk(ledger, rebuilt)


def check_queue_growth(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Queue size at ``as_of`` against the queue a day earlier."""
    previous_cut = as_of - dt.timedelta(hours=24)
    current = review.review_queue(StagedFeeds(spark, root, loaded_before=as_of).queue_facts, as_of)
    previous = review.review_queue(StagedFeeds(spark, root, loaded_before=previous_cut).queue_facts, previous_cut)
    return checks.check_queue_growth(previous, current)


def check_population_ties_out(spark: SparkSession, root: str) -> DataFrame:
    """Every slot lands in exactly one final status with no fan-out."""
    feeds = StagedFeeds(spark, root)
    return checks.check_population_ties_out(feeds.raw("appointments"), feeds.fact)


def feed_freshness(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of each feed's newest timestamp against its limits."""
    feeds = StagedFeeds(spark, root)
    frames = {name: feeds.raw(name) for name in ("appointments", "billing_lines", "patients", "doctors")}
    return checks.feed_freshness(frames, as_of)


def late_arrival_restatement(
    spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 12, 1, 5, 0, 0)
) -> DataFrame:
    """Monthly mart keys whose figures change because of rows loaded after ``cutoff``."""
    from attendlens.operators.restatement import restated_months

    before = marts.no_show_by_month(StagedFeeds(spark, root, loaded_before=cutoff).fact, ordered=False)
    after = marts.no_show_by_month(StagedFeeds(spark, root).fact, ordered=False)
    return restated_months(before, after)


# ------------------------------------------------------------------ graphs


def chain_components(spark: SparkSession, root: str) -> DataFrame:
    """Slots connected by any reschedule link, grouped into components."""
    from attendlens.operators import graph

    return graph.chain_components(StagedFeeds(spark, root).raw("appointments"))


def logical_visits(spark: SparkSession, root: str, max_hops: int = 20) -> DataFrame:
    """Validated reschedule chains collapsed into logical visits."""
    from attendlens.operators import graph

    feeds = StagedFeeds(spark, root)
    return graph.logical_visits(links.reschedule_chains(feeds.appointments), feeds.fact, max_hops)


def chain_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Logical visits per chain length and outcome."""
    from attendlens.operators import graph

    return graph.chain_length_profile(logical_visits(spark, root))


def logical_visit_rates(spark: SparkSession, root: str) -> DataFrame:
    """No-show rate at logical-visit grain."""
    from attendlens.operators import graph

    return graph.logical_visit_rates(logical_visits(spark, root))


# -------------------------------------------------------------- publishing


def build_marts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build and publish the six marts; rows per published mart."""
    from attendlens.plans import publish

    return publish.build_marts(spark, root, as_of)


def data_tests(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sixteen data assertions, one report row each."""
    from attendlens.plans import publish

    return publish.data_tests(spark, root, as_of)


def run_checks_publish_guard(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A guarded publish attempt and what readers see before and after it."""
    from attendlens.plans import publish

    return publish.run_checks_publish_guard(spark, root, as_of)


# ------------------------------------------------------------- approximate


def approx_distinct_patients_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct patients per location and month."""
    from attendlens.operators import approx

    return approx.approx_distinct_patients_by_month(StagedFeeds(spark, root).raw("appointments"))


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lead-time median and 90th percentile per location and type."""
    from attendlens.operators import approx

    return approx.approx_lead_time_quantiles(StagedFeeds(spark, root).raw("appointments"))


def approx_top_no_show_patients(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Patients with the most true no-shows, for outreach."""
    from attendlens.operators import approx

    return approx.top_no_show_patients(StagedFeeds(spark, root).fact, k)


# ------------------------------------------------------------------ models


def no_show_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Learned no-show probability of December 2024's intended slots."""
    from attendlens.operators import models

    return models.no_show_risk(StagedFeeds(spark, root).fact)


def review_outcome_model(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Suggested statuses for queued slots, learned from earlier decisions."""
    from attendlens.operators import models

    feeds = StagedFeeds(spark, root)
    queue = review.review_queue(feeds.queue_facts, as_of)
    reviews = review.confirmed_reviews(queue, review.choose_decisions(feeds.decisions, None, as_of))
    return models.review_outcome_suggestions(reviews, queue)


def engagement_risk_scoring(
    spark: SparkSession,
    root: str,
    train_quarter: dt.datetime = dt.datetime(2024, 7, 1),
    score_quarter: dt.datetime = dt.datetime(2024, 10, 1),
) -> DataFrame:
    """Learned forecast of each patient's no-shows in the next quarter."""
    from attendlens.operators import models

    return models.engagement_forecast(StagedFeeds(spark, root).fact, train_quarter, score_quarter)


# --------------------------------------------------------- further analyses


def confirmed_rates_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The monthly mart recomputed after applying the ledger's human decisions."""
    feeds = StagedFeeds(spark, root)
    return marts.no_show_by_month(review.corrected_fact(feeds.fact, feeds.ledger), ordered=False)


def duplicate_adjusted_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation bridge with double submissions (all but the keeper) removed."""
    feeds = StagedFeeds(spark, root)
    extra_copies = links.duplicate_slots(feeds.appointments).filter(~F.col("is_keeper")).select("appointment_id")
    return marts.reconciliation_bridge(feeds.fact.join(extra_copies, "appointment_id", "left_anti"))


def reschedule_lead_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far validated moves shift visits, per clinic location and type."""
    return links.reschedule_lead_shift(StagedFeeds(spark, root).appointments)


def policy_rate_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per month: naive, implemented true, written-policy and human-confirmed rates."""
    feeds = StagedFeeds(spark, root)
    return marts.policy_rate_comparison(feeds.fact, feeds.ledger)


def publish_checked_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Check the ledger, billing lines and decisions, and publish those without an error; one row per check."""
    from attendlens.plans import publish

    feeds = StagedFeeds(spark, root)
    tables = {name: feeds.raw(name) for name in ("confirmed_ledger", "billing_lines", "review_decisions")}
    return publish.publish_checked_tables(tables, checks.FEED_CHECKS, {"appointments": feeds.raw("appointments")})


def provider_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Offered, booked, attended and open hours per provider and week, to find idle providers and empty chairs."""
    feeds = StagedFeeds(spark, root)
    return capacity.provider_utilisation(feeds.raw("provider_slots"), feeds.raw("appointments"), feeds.raw("doctors"))


def overbooking_plan(spark: SparkSession, root: str, max_risk: float = 0.05) -> DataFrame:
    """Extra patients that each clinic session can book at little risk of overcrowding."""
    return capacity.overbooking_plan(StagedFeeds(spark, root).appointments, max_risk)


def patient_return_rates(
    spark: SparkSession, root: str, data_end: dt.datetime = dt.datetime(2025, 1, 1)
) -> DataFrame:
    """How often patients attend again after a missed visit, beside those who attended."""
    feeds = StagedFeeds(spark, root)
    return returns.patient_return_rates(feeds.appointments, feeds.patients, data_end)


def missing_charges(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, min_age_days: int = 90
) -> DataFrame:
    """Attended visits that were never charged, with the amount to expect."""
    feeds = StagedFeeds(spark, root)
    return billing_ops.missing_charges(feeds.appointments, feeds.raw("billing_lines"), as_of, min_age_days)


def research_extract(
    spark: SparkSession, root: str, secret: bytes | None = None, min_patients: int = 11
) -> DataFrame:
    """De-identified visits to share; without a ``secret``, codes can't be linked to those of other extracts."""
    feeds = StagedFeeds(spark, root)
    return extract.research_extract(
        feeds.appointments, feeds.patients, secret or secrets.token_bytes(32), min_patients
    )


def _one_row_per_slot(feeds: StagedFeeds, with_copies: bool = False) -> DataFrame:
    """Each slot as last loaded, staged; double submissions only ``with_copies``."""
    slots = stage_slots(latest_slots(feeds.raw("appointments")), keep=("loaded_at",))
    if with_copies:
        return slots
    copies = links.duplicate_slots(feeds.appointments).filter(~F.col("is_keeper")).select("appointment_id")
    return slots.join(copies, "appointment_id", "left_anti")


def backfill_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Chairs set free by cancellations and moves, with the waiting visit that could take each."""
    feeds = StagedFeeds(spark, root)
    return backfill.backfill_assignments(_one_row_per_slot(feeds), roster.walk_in_records(feeds.patients))


def booking_loops(spark: SparkSession, root: str, min_slots: int = 3) -> DataFrame:
    """Patients who keep booking and giving up slots, run by run."""
    feeds = StagedFeeds(spark, root)
    slots = _one_row_per_slot(feeds, with_copies=True)
    return returns.booking_loops(slots, roster.walk_in_records(feeds.patients), min_slots)


def missed_visit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Idle hours, lost charges and no-show fees of missed visits per clinic and month."""
    feeds = StagedFeeds(spark, root)
    billing = feeds.raw("billing_lines")
    charges = billing_ops.usual_charges(feeds.appointments, billing)
    return billing_ops.missed_visit_cost(_one_row_per_slot(feeds), feeds.raw("provider_slots"), billing, charges)


def provider_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Places on a provider's schedule that overlap others in time."""
    return capacity.provider_overlaps(StagedFeeds(spark, root).raw("provider_slots"))


def rate_shift_shares(
    spark: SparkSession,
    root: str,
    before: rate_changes.Period = (dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)),
    after: rate_changes.Period = (dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)),
) -> DataFrame:
    """The change of the no-show rate between two periods, split among the visits' mix and behaviour."""
    return rate_changes.rate_shift_shares(StagedFeeds(spark, root).fact, before, after)


def rate_change_points(spark: SparkSession, root: str, penalty: float | None = None) -> DataFrame:
    """Spans of weeks in which each clinic keyed its statuses in one way."""
    slots = stage_slots(StagedFeeds(spark, root).raw("appointments"), keep=("status",))
    return rate_changes.rate_change_points(slots, penalty)


def shared_patients(
    spark: SparkSession,
    root: str,
    first_month: dt.datetime = dt.datetime(2023, 1, 1),
    last_month: dt.datetime = dt.datetime(2024, 12, 1),
) -> DataFrame:
    """Patients that clinics share, answered from monthly summaries stored in the working folder."""
    folder = workspace(spark, "patient_summaries")
    shared.patient_summaries(StagedFeeds(spark, root).appointments).write.parquet(folder)
    return shared.shared_patients(spark.read.parquet(folder), first_month, last_month)


def relink_moves(spark: SparkSession, root: str) -> DataFrame:
    """The slots that moved visits went to, also where their links are missing or wrong."""
    feeds = StagedFeeds(spark, root)
    return links.relink_moves(_one_row_per_slot(feeds, with_copies=True), roster.walk_in_records(feeds.patients))


def steady_rates(spark: SparkSession, root: str) -> DataFrame:
    """No-show rates of providers and patients, allowing for how few visits many have."""
    return steady.steady_rates(StagedFeeds(spark, root).appointments)


def no_show_subgroups(spark: SparkSession, root: str, top_k: int = 20) -> DataFrame:
    """Combinations of patient and visit attributes with the most no-shows beyond the average."""
    return subgroups.no_show_subgroups(StagedFeeds(spark, root).fact, top_k)

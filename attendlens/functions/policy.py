"""Business rules stated as data: status spellings, reason groups, bands, limits."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Raw status spellings (after trimming spaces and lower-casing) that mean the
# patient did not come.
NO_SHOW_SPELLINGS = ("no_show", "missed", "no-show")

# Cancel reasons (trimmed, lower-cased) that put a cancellation on the patient
# or on the clinic.
PATIENT_CANCEL_REASONS = ("patient_request",)
CLINIC_CANCEL_REASONS = ("clinic_cancelled", "provider_unavailable", "weather")

# The seven canonical slot statuses.
CANONICAL_STATUSES = (
    "attended",
    "no_show",
    "rescheduled",
    "cancelled_patient",
    "cancelled_clinic",
    "cancelled_unknown",
    "flagged_dq",
)

# Statuses a reviewer may confirm; flagged_dq is not a decision.
DECISION_STATUSES = (
    "attended",
    "no_show",
    "rescheduled",
    "cancelled_patient",
    "cancelled_clinic",
    "cancelled_unknown",
)

# Recognised billing line types (lower-cased, not trimmed).
OFFICE_VISIT = "office_visit"
NO_SHOW_FEE = "no_show_fee"
LATE_CANCEL_FEE = "late_cancel_fee"

# Age bands: exclusive upper bound of age and label; anything else is 65_plus.
AGE_BANDS = ((18, "under_18"), (35, "18_34"), (50, "35_49"), (65, "50_64"))
OLDEST_AGE_BAND = "65_plus"
AGE_REFERENCE_YEAR = 2024

# Engagement risk tiers on the unrounded ratio of true no-shows to intended visits.
HIGH_RISK_RATIO = 0.30
MEDIUM_RISK_RATIO = 0.15

# Review queue reasons and billing hints.
DQ_REASONS = (
    "status_rescheduled_no_link",
    "link_present_no_rescheduled_status",
    "broken_chain",
    "other",
)
BILLING_HINTS = ("likely_attended", "likely_no_show", "likely_late_cancel", "no_billing_signal")

# Label stored on the reconciliation bridge saying which rule set produced it.
POLICY_LABEL = (
    "implemented: unvalidated rescheduled -> flagged_dq; linked no-shows leave the numerator; "
    "flagged slots stay intended unless confirmed origins"
)

# Review queue growth that trips the daily alert.
QUEUE_GROWTH_LIMIT = 50


@dataclass(frozen=True)
class FreshnessRule:
    """Limits on the age of a feed's newest timestamp; None means no limit."""

    feed: str
    column: str
    warn_after: dt.timedelta | None
    error_after: dt.timedelta | None


# Limits the daily build checks before it runs.
FRESHNESS_RULES: tuple[FreshnessRule, ...] = (
    FreshnessRule("appointments", "booked_at", dt.timedelta(hours=36), dt.timedelta(hours=48)),
    FreshnessRule("billing_lines", "posted_at", dt.timedelta(hours=48), dt.timedelta(hours=72)),
    FreshnessRule("patients", "registered_at", dt.timedelta(hours=168), None),
    FreshnessRule("doctors", "hired_at", dt.timedelta(hours=168), None),
)


# The stricter limits of the written run book: slots fail after 25 hours,
# patients and providers warn after 7 days, billing only warns after 72 hours.
WRITTEN_FRESHNESS_RULES: tuple[FreshnessRule, ...] = (
    FreshnessRule("appointments", "booked_at", None, dt.timedelta(hours=25)),
    FreshnessRule("billing_lines", "posted_at", dt.timedelta(hours=72), None),
    FreshnessRule("patients", "registered_at", dt.timedelta(days=7), None),
    FreshnessRule("doctors", "hired_at", dt.timedelta(days=7), None),
)


@dataclass(frozen=True)
class Policy:
    """The rule parameters jobs accept, with the defaults above."""

    age_reference_year: int = AGE_REFERENCE_YEAR
    high_risk_ratio: float = HIGH_RISK_RATIO
    medium_risk_ratio: float = MEDIUM_RISK_RATIO
    queue_growth_limit: int = QUEUE_GROWTH_LIMIT
    freshness: tuple[FreshnessRule, ...] = field(default=FRESHNESS_RULES)


DEFAULT_POLICY = Policy()

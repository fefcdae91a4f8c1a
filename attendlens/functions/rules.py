"""The slot, billing and review rules as named Spark SQL expressions.

Each function returns expression text over the named columns, for use in
``selectExpr`` / ``F.expr``. Rule lists are ordered: the first match wins,
and a NULL condition does not match.
"""

from __future__ import annotations

from attendlens.functions import policy as P
from attendlens.functions.sql import clean_lower, in_list, month_start, quote


def normalize_text(column: str, case: str = "lower", trim: bool = False) -> str:
    """Case-fold (``lower`` or ``upper``) and optionally space-trim a text column."""
    inner = f"trim({column})" if trim else column
    return f"{case}({inner})"


def age_band(birth_year: str = "birth_year", reference_year: int = P.AGE_REFERENCE_YEAR) -> str:
    """Band of age = reference year minus birth year; a NULL birth year falls to the oldest band."""
    whens = " ".join(
        f"WHEN {reference_year} - {birth_year} < {upper} THEN {quote(label)}" for upper, label in P.AGE_BANDS
    )
    return f"CASE {whens} ELSE {quote(P.OLDEST_AGE_BAND)} END"


def inactive_provider(is_active: str = "is_active") -> str:
    """True only when the active flag is false; NULL or true give false."""
    return f"{is_active} <=> false"


def canonical_status(
    raw_status: str = "raw_status", cancel_reason: str = "cancel_reason", forward_link: str = "rescheduled_to_id"
) -> str:
    """One of the seven canonical statuses from the cleaned raw status."""
    reason = clean_lower(cancel_reason)
    cancelled = f"{raw_status} = 'cancelled'"
    return (
        "CASE "
        f"WHEN {raw_status} = 'attended' THEN 'attended' "
        f"WHEN {raw_status} IN {in_list(P.NO_SHOW_SPELLINGS)} THEN 'no_show' "
        f"WHEN {cancelled} AND {reason} IN {in_list(P.PATIENT_CANCEL_REASONS)} THEN 'cancelled_patient' "
        f"WHEN {cancelled} AND {reason} IN {in_list(P.CLINIC_CANCEL_REASONS)} THEN 'cancelled_clinic' "
        f"WHEN {cancelled} AND {cancel_reason} IS NULL THEN 'cancelled_unknown' "
        f"WHEN {raw_status} = 'rescheduled' AND {forward_link} IS NOT NULL THEN 'rescheduled' "
        "ELSE 'flagged_dq' END"
    )


def reschedule_flags(
    raw_status: str = "raw_status", to_id: str = "rescheduled_to_id", from_id: str = "rescheduled_from_id"
) -> dict[str, str]:
    """The four reschedule flags; never NULL."""
    keyed = f"({raw_status} <=> 'rescheduled')"
    return {
        "has_rescheduled_status": keyed,
        "has_rescheduled_to_link": f"{to_id} IS NOT NULL",
        "is_reschedule_target": f"{from_id} IS NOT NULL",
        "is_confirmed_reschedule_origin": f"{keyed} AND {to_id} IS NOT NULL",
    }


def line_type_flags(line_type: str = "line_type") -> dict[str, str]:
    """Recognised billing line types, compared after lower-casing only; NULL gives false."""
    lowered = f"lower({line_type})"
    return {
        "is_office_visit": f"{lowered} <=> {quote(P.OFFICE_VISIT)}",
        "is_no_show_fee": f"{lowered} <=> {quote(P.NO_SHOW_FEE)}",
        "is_late_cancel_fee": f"{lowered} <=> {quote(P.LATE_CANCEL_FEE)}",
    }


def cross_month_posting(service_at: str = "service_at", posted_at: str = "posted_at") -> str:
    """Posted in another calendar month than served (either direction); false if either is NULL."""
    return f"coalesce({month_start(posted_at)} <> {month_start(service_at)}, false)"


def chain_flags(matched: str, target_back_link: str, origin_id: str) -> dict[str, str]:
    """Validated: a target matched and points back at the origin. Broken: nothing matched."""
    return {
        "is_chain_validated": f"coalesce({matched} AND {target_back_link} = {origin_id}, false)",
        "is_broken_chain": f"{matched} IS NULL",
    }


def billing_defaults() -> dict[str, str]:
    """Billing context of slots without billing: flags false, totals and counts zero."""
    return {
        "has_office_visit_charge": "coalesce(has_office_visit_charge, false)",
        "has_no_show_fee": "coalesce(has_no_show_fee, false)",
        "has_late_cancel_fee": "coalesce(has_late_cancel_fee, false)",
        "has_cross_month_posting": "coalesce(has_cross_month_posting, false)",
        "total_billed": "coalesce(total_billed, CAST(0 AS DECIMAL(28,2)))",
        "billing_line_count": "coalesce(billing_line_count, CAST(0 AS BIGINT))",
    }


def final_status(canonical: str = "canonical_status", validated: str = "is_chain_validated") -> str:
    """The canonical status, except a rescheduled slot whose link did not validate is flagged."""
    return f"CASE WHEN {canonical} = 'rescheduled' AND NOT ({validated} <=> true) THEN 'flagged_dq' ELSE {canonical} END"


def true_no_show(canonical: str = "canonical_status", to_id: str = "rescheduled_to_id") -> str:
    """A canonical no-show with no forward link."""
    return f"coalesce({canonical} = 'no_show' AND {to_id} IS NULL, false)"


def intended_visit(canonical: str = "canonical_status", origin: str = "is_confirmed_reschedule_origin") -> str:
    """Any cancellation or a confirmed reschedule origin is not an intended visit."""
    return f"NOT (coalesce({canonical} LIKE 'cancelled%', false) OR coalesce({origin}, false))"


def dq_reason(
    raw_status: str = "raw_status", to_id: str = "rescheduled_to_id", broken: str = "is_broken_chain"
) -> str:
    """Why a slot is queued; a NULL status is 'other' even when linked."""
    return (
        "CASE "
        f"WHEN {raw_status} = 'rescheduled' AND {to_id} IS NULL THEN 'status_rescheduled_no_link' "
        f"WHEN {raw_status} IS NOT NULL AND {raw_status} <> 'rescheduled' AND {to_id} IS NOT NULL "
        "THEN 'link_present_no_rescheduled_status' "
        f"WHEN {broken} <=> true THEN 'broken_chain' "
        "ELSE 'other' END"
    )


def billing_hint() -> str:
    """What the billing suggests; advisory only, it never changes a status."""
    return (
        "CASE WHEN has_office_visit_charge THEN 'likely_attended' "
        "WHEN has_no_show_fee THEN 'likely_no_show' "
        "WHEN has_late_cancel_fee THEN 'likely_late_cancel' "
        "ELSE 'no_billing_signal' END"
    )


def review_placeholders(as_of: str) -> dict[str, str]:
    """Empty reviewer fields and the run time on a freshly built queue row.

    ``as_of`` is SQL text for the run timestamp, e.g. a TIMESTAMP_NTZ literal.
    """
    return {
        "is_reviewed": "false",
        "confirmed_status": "CAST(NULL AS STRING)",
        "confirmed_by": "CAST(NULL AS STRING)",
        "confirmed_at": "CAST(NULL AS TIMESTAMP_NTZ)",
        "queue_generated_at": f"CAST({as_of} AS TIMESTAMP_NTZ)",
    }


def billing_signal_used(hint: str = "billing_hint", confirmed: str = "confirmed_status") -> str:
    """A billing hint existed and a status was confirmed; the two need not agree."""
    return f"{hint} <> 'no_billing_signal' AND {confirmed} IS NOT NULL"


def risk_tier(
    true_no_shows: str = "true_no_show_count",
    intended: str = "intended_visits",
    high: float = P.HIGH_RISK_RATIO,
    medium: float = P.MEDIUM_RISK_RATIO,
) -> str:
    """Tier on the unrounded ratio, compared exactly in millionths (no division)."""
    scale = 1_000_000
    t = f"CAST({true_no_shows} AS DECIMAL(38,0)) * {scale}"
    i = f"CAST({intended} AS DECIMAL(38,0))"
    return (
        f"CASE WHEN {i} <= 0 THEN 'no_history' "
        f"WHEN {t} >= {int(round(high * scale))} * {i} THEN 'high_risk' "
        f"WHEN {t} >= {int(round(medium * scale))} * {i} THEN 'medium_risk' "
        f"WHEN {true_no_shows} > 0 THEN 'low_risk' ELSE 'no_history' END"
    )

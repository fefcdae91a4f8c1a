-- uses: appointment_facts
-- The review queue as of the daily run at 2025-01-01 06:00.
SELECT
    appointment_id, patient_id, doctor_id, location, appointment_type, scheduled_for, booked_at,
    raw_status, canonical_status, cancel_reason, rescheduled_to_id, rescheduled_from_id,
    has_rescheduled_status, has_rescheduled_to_link, is_chain_validated, is_broken_chain,
    target_appointment_id, has_office_visit_charge, has_no_show_fee, has_late_cancel_fee,
    total_billed, age_band, insurance_plan, home_location, provider_name, specialty,
    CASE
        WHEN raw_status = 'rescheduled' AND rescheduled_to_id IS NULL THEN 'status_rescheduled_no_link'
        WHEN raw_status IS NOT NULL AND raw_status <> 'rescheduled' AND rescheduled_to_id IS NOT NULL
            THEN 'link_present_no_rescheduled_status'
        WHEN is_broken_chain THEN 'broken_chain'
        ELSE 'other'
    END AS dq_reason,
    CASE
        WHEN has_office_visit_charge THEN 'likely_attended'
        WHEN has_no_show_fee THEN 'likely_no_show'
        WHEN has_late_cancel_fee THEN 'likely_late_cancel'
        ELSE 'no_billing_signal'
    END AS billing_hint,
    false AS is_reviewed,
    CAST(NULL AS VARCHAR) AS confirmed_status,
    CAST(NULL AS VARCHAR) AS confirmed_by,
    CAST(NULL AS TIMESTAMP) AS confirmed_at,
    TIMESTAMP '2025-01-01 06:00:00' AS queue_generated_at
FROM appointment_facts
WHERE final_status = 'flagged_dq'

-- Staged slots: canonical status and the four reschedule flags.
SELECT
    appointment_id,
    patient_id,
    doctor_id,
    location,
    lower(appointment_type) AS appointment_type,
    CAST(scheduled_for AS TIMESTAMP) AS scheduled_for,
    CAST(booked_at AS TIMESTAMP) AS booked_at,
    CAST(checked_in_at AS TIMESTAMP) AS checked_in_at,
    CAST(checkout_at AS TIMESTAMP) AS checkout_at,
    cancel_reason,
    rescheduled_to_id,
    rescheduled_from_id,
    lower(trim(status, ' ')) AS raw_status,
    CASE
        WHEN lower(trim(status, ' ')) = 'attended' THEN 'attended'
        WHEN lower(trim(status, ' ')) IN ('no_show', 'missed', 'no-show') THEN 'no_show'
        WHEN lower(trim(status, ' ')) = 'cancelled' AND lower(trim(cancel_reason, ' ')) = 'patient_request'
            THEN 'cancelled_patient'
        WHEN lower(trim(status, ' ')) = 'cancelled'
            AND lower(trim(cancel_reason, ' ')) IN ('clinic_cancelled', 'provider_unavailable', 'weather')
            THEN 'cancelled_clinic'
        WHEN lower(trim(status, ' ')) = 'cancelled' AND cancel_reason IS NULL THEN 'cancelled_unknown'
        WHEN lower(trim(status, ' ')) = 'rescheduled' AND rescheduled_to_id IS NOT NULL THEN 'rescheduled'
        ELSE 'flagged_dq'
    END AS canonical_status,
    coalesce(lower(trim(status, ' ')) = 'rescheduled', false) AS has_rescheduled_status,
    rescheduled_to_id IS NOT NULL AS has_rescheduled_to_link,
    rescheduled_from_id IS NOT NULL AS is_reschedule_target,
    coalesce(lower(trim(status, ' ')) = 'rescheduled', false) AND rescheduled_to_id IS NOT NULL
        AS is_confirmed_reschedule_origin
FROM appointments

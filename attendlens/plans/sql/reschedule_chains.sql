-- uses: stage_appointments
-- One-hop validation of reschedule links.
SELECT
    o.appointment_id,
    o.rescheduled_to_id AS target_appointment_id,
    o.patient_id,
    o.scheduled_for AS original_scheduled_for,
    t.scheduled_for AS target_scheduled_for,
    t.canonical_status AS target_status,
    coalesce(t.appointment_id IS NOT NULL AND t.rescheduled_from_id = o.appointment_id, false)
        AS is_chain_validated,
    t.appointment_id IS NULL AS is_broken_chain,
    'reschedule_origin' AS chain_role
FROM stage_appointments AS o
LEFT JOIN (SELECT * FROM stage_appointments WHERE is_reschedule_target) AS t
    ON t.appointment_id = o.rescheduled_to_id AND t.patient_id = o.patient_id
WHERE o.is_confirmed_reschedule_origin
UNION ALL
SELECT
    appointment_id,
    CAST(NULL AS BIGINT),
    patient_id,
    scheduled_for,
    CAST(NULL AS TIMESTAMP),
    CAST(NULL AS VARCHAR),
    false,
    true,
    'status_only_mismatch'
FROM stage_appointments
WHERE has_rescheduled_status AND NOT has_rescheduled_to_link

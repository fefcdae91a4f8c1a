-- uses: review_queue
-- Queue rows not resolved by the ledger, with their age in days.
SELECT appointment_id, patient_id, location, scheduled_for, dq_reason, billing_hint,
    CAST(floor(epoch_us(TIMESTAMP '2025-01-01 06:00:00' - scheduled_for) / 86400000000.0) AS BIGINT) AS age_days
FROM review_queue
WHERE appointment_id NOT IN (SELECT appointment_id FROM confirmed_ledger)

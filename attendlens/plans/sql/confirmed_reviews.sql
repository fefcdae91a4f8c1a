-- uses: review_queue, chosen_decisions
-- Queue rows with their chosen decision.
SELECT
    q.appointment_id, q.patient_id, q.doctor_id, q.location, q.appointment_type, q.scheduled_for,
    q.raw_status, q.dq_reason, q.billing_hint, d.confirmed_status, d.confirmed_by, d.confirmed_at,
    q.billing_hint <> 'no_billing_signal' AND d.confirmed_status IS NOT NULL AS billing_signal_used,
    q.queue_generated_at
FROM review_queue AS q
JOIN chosen_decisions AS d ON d.appointment_id = q.appointment_id

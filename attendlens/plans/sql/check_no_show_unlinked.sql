-- uses: fact_appointments
-- True no-shows with a forward link.
SELECT appointment_id, rescheduled_to_id FROM fact_appointments
WHERE is_true_no_show AND rescheduled_to_id IS NOT NULL

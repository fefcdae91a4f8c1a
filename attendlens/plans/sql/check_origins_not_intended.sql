-- uses: fact_appointments
-- Confirmed origins counted as intended.
SELECT appointment_id, final_status FROM fact_appointments
WHERE is_confirmed_reschedule_origin AND is_intended_visit

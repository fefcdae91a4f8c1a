-- uses: stage_appointments
-- The last loaded row of each slot, staged; slots whose last load holds differing rows are left out.
WITH last_load AS (
    SELECT *, count(*) OVER (PARTITION BY appointment_id) AS n FROM (
        SELECT * FROM (SELECT DISTINCT * FROM appointments)
        QUALIFY rank() OVER (PARTITION BY appointment_id ORDER BY loaded_at DESC NULLS LAST) = 1
    )
)
SELECT DISTINCT s.*, l.loaded_at
FROM last_load l JOIN stage_appointments s ON s.appointment_id = l.appointment_id
    AND s.patient_id IS NOT DISTINCT FROM l.patient_id AND s.doctor_id IS NOT DISTINCT FROM l.doctor_id
    AND s.location IS NOT DISTINCT FROM l.location AND s.appointment_type IS NOT DISTINCT FROM lower(l.appointment_type)
    AND s.scheduled_for IS NOT DISTINCT FROM l.scheduled_for AND s.booked_at IS NOT DISTINCT FROM l.booked_at
    AND s.checked_in_at IS NOT DISTINCT FROM l.checked_in_at AND s.checkout_at IS NOT DISTINCT FROM l.checkout_at
    AND s.cancel_reason IS NOT DISTINCT FROM l.cancel_reason
    AND s.rescheduled_to_id IS NOT DISTINCT FROM l.rescheduled_to_id
    AND s.rescheduled_from_id IS NOT DISTINCT FROM l.rescheduled_from_id
    AND s.raw_status IS NOT DISTINCT FROM lower(trim(l.status, ' '))
WHERE l.n = 1

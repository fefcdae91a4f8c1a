-- uses: stage_appointments
-- How far validated moves shift the visit, per location and type.
WITH slots AS (
    SELECT DISTINCT appointment_id, patient_id, location, appointment_type, scheduled_for, rescheduled_to_id,
        rescheduled_from_id, is_reschedule_target, is_confirmed_reschedule_origin
    FROM stage_appointments
)
SELECT o.location, o.appointment_type,
    count(*) AS validated_moves,
    avg(epoch_us(t.scheduled_for - o.scheduled_for) / 86400000000.0) AS avg_shift_days,
    max(epoch_us(t.scheduled_for - o.scheduled_for) / 86400000000.0) AS max_shift_days,
    count(*) FILTER (WHERE t.scheduled_for < o.scheduled_for) AS moved_earlier
FROM slots AS o
JOIN slots AS t
    ON t.appointment_id = o.rescheduled_to_id AND t.patient_id = o.patient_id
   AND t.rescheduled_from_id = o.appointment_id AND t.is_reschedule_target
WHERE o.is_confirmed_reschedule_origin
GROUP BY ALL

WITH moves AS (
    SELECT DISTINCT appointment_id, patient_id, scheduled_for, rescheduled_to_id, loaded_at,
        loaded_at + INTERVAL 30 DAY AS alert_at
    FROM appointments
    WHERE lower(trim(status)) = 'rescheduled'
),
by_forward_link AS (
    SELECT m.* FROM moves m JOIN appointments a
        ON a.appointment_id = m.rescheduled_to_id AND a.patient_id = m.patient_id
    WHERE a.appointment_id <> m.appointment_id AND a.loaded_at <= m.alert_at
),
by_back_link AS (
    SELECT m.* FROM moves m JOIN appointments a
        ON a.rescheduled_from_id = m.appointment_id AND a.patient_id = m.patient_id
    WHERE a.appointment_id <> m.appointment_id AND a.loaded_at <= m.alert_at
)
SELECT appointment_id, patient_id, scheduled_for, alert_at
FROM (SELECT * FROM moves EXCEPT SELECT * FROM by_forward_link EXCEPT SELECT * FROM by_back_link)
WHERE alert_at < (SELECT max(loaded_at) FROM appointments)

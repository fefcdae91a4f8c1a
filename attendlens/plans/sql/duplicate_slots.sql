-- uses: stage_appointments
-- Double submissions: distinct ids sharing the five slot details.
WITH s AS (
    SELECT DISTINCT appointment_id, patient_id, doctor_id, location, appointment_type, scheduled_for
    FROM stage_appointments
),
g AS (
    SELECT *,
        min(appointment_id) OVER w AS keeper_id,
        count(*) OVER w AS group_size
    FROM s
    WINDOW w AS (PARTITION BY patient_id, doctor_id, location, appointment_type, scheduled_for)
)
SELECT appointment_id, keeper_id, appointment_id = keeper_id AS is_keeper, group_size
FROM g WHERE group_size >= 2

-- uses: latest_slots, stage_patients
-- Where visits that look missed or unclear were moved to: by their links, and by when the new slot was booked.
WITH slot AS (
    SELECT *, lower(trim(location, ' ')) AS clinic FROM latest_slots
    WHERE patient_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM stage_patients p WHERE p.patient_id = latest_slots.patient_id
            AND sex = 'U' AND birth_year IS NULL AND home_location IS NULL
    )
),
visit AS (SELECT * FROM slot WHERE canonical_status IN ('no_show', 'rescheduled', 'flagged_dq')),
pair AS (
    SELECT v.appointment_id, n.appointment_id AS new_id, v.doctor_id IS DISTINCT FROM n.doctor_id AS other_doctor,
        epoch_us(v.loaded_at) - epoch_us(n.booked_at) AS wait
    FROM visit v JOIN slot n USING (patient_id, clinic, appointment_type)
    WHERE n.appointment_id <> v.appointment_id AND n.booked_at < v.scheduled_for
        AND n.booked_at BETWEEN v.loaded_at - INTERVAL 30 HOURS AND v.loaded_at
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY other_doctor, wait, new_id) AS for_old,
        row_number() OVER (PARTITION BY new_id ORDER BY other_doctor, wait, appointment_id) AS for_new
    FROM pair
)
SELECT v.appointment_id, t.appointment_id AS linked_target_id, r.new_id AS proposed_target_id
FROM visit v
LEFT JOIN slot t ON t.appointment_id = v.rescheduled_to_id AND t.rescheduled_from_id = v.appointment_id
    AND t.patient_id = v.patient_id AND t.appointment_id <> v.appointment_id
LEFT JOIN ranked r ON r.appointment_id = v.appointment_id AND for_old = 1 AND for_new = 1

-- uses: latest_slots, stage_patients
-- Runs of three or more slots that a patient booked and gave up.
WITH slot AS (
    SELECT *, canonical_status IN ('cancelled_patient', 'cancelled_unknown', 'rescheduled') AS given_up
    FROM latest_slots
    WHERE scheduled_for IS NOT NULL AND canonical_status <> 'cancelled_clinic' AND patient_id IS NOT NULL
        AND NOT EXISTS (
            SELECT 1 FROM stage_patients p WHERE p.patient_id = latest_slots.patient_id
                AND sex = 'U' AND birth_year IS NULL AND home_location IS NULL
        )
),
numbered AS (
    SELECT *, row_number() OVER o AS place, lead(canonical_status) OVER o AS next_status,
        row_number() OVER o - row_number() OVER (PARTITION BY patient_id, given_up ORDER BY scheduled_for, appointment_id) AS run
    FROM slot WINDOW o AS (PARTITION BY patient_id ORDER BY scheduled_for, appointment_id)
)
SELECT patient_id, arg_min(appointment_id, place) AS first_appointment_id,
    arg_max(appointment_id, place) AS last_appointment_id, count(*) AS slots,
    (max(struct_pack(place := place, next_status := next_status))).next_status AS ended_by
FROM numbered WHERE given_up GROUP BY patient_id, run HAVING count(*) >= 3

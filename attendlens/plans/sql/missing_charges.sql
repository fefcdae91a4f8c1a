-- uses: stage_appointments
-- Attended visits without an office-visit charge 90 days later, and the usual charge for their type.
WITH line AS (
    SELECT DISTINCT * FROM billing_lines WHERE lower(trim(line_type, ' ')) = 'office_visit'
),
amount AS (
    SELECT appointment_type, avg(CAST(billed_amount AS DOUBLE)) AS expected_amount
    FROM line JOIN (
        SELECT DISTINCT appointment_id, appointment_type FROM stage_appointments WHERE canonical_status = 'attended'
    ) USING (appointment_id)
    GROUP BY appointment_type
),
visit AS (
    SELECT DISTINCT appointment_id, patient_id, doctor_id, location, appointment_type, scheduled_for
    FROM stage_appointments
    WHERE canonical_status = 'attended' AND scheduled_for <= TIMESTAMP '2025-01-01 06:00:00' - INTERVAL 90 DAY
)
SELECT v.*, expected_amount
FROM visit v LEFT JOIN amount m ON v.appointment_type IS NOT DISTINCT FROM m.appointment_type
WHERE NOT EXISTS (
    SELECT 1 FROM stage_appointments s
    WHERE s.appointment_id IN (SELECT appointment_id FROM line WHERE appointment_id IS NOT NULL)
        AND s.patient_id IS NOT DISTINCT FROM v.patient_id
        AND s.doctor_id IS NOT DISTINCT FROM v.doctor_id
        AND s.location IS NOT DISTINCT FROM v.location
        AND s.appointment_type IS NOT DISTINCT FROM v.appointment_type
        AND s.scheduled_for IS NOT DISTINCT FROM v.scheduled_for
)

-- uses: stage_appointments
-- The mean office-visit charge of attended slots per type.
SELECT appointment_type, avg(CAST(billed_amount AS DOUBLE)) AS expected_amount
FROM (SELECT DISTINCT * FROM billing_lines) JOIN (
    SELECT DISTINCT appointment_id, appointment_type FROM stage_appointments WHERE canonical_status = 'attended'
) USING (appointment_id)
WHERE lower(trim(line_type, ' ')) = 'office_visit'
GROUP BY appointment_type

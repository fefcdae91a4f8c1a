-- Hours offered, booked, attended and open per provider and week.
WITH place AS (SELECT DISTINCT * FROM provider_slots),
judged AS (
    SELECT p.*,
        p.appointment_id IS NULL OR (
            EXISTS (SELECT 1 FROM appointments a WHERE a.appointment_id = p.appointment_id)
            AND NOT EXISTS (
                SELECT 1 FROM appointments a
                WHERE a.appointment_id = p.appointment_id
                    AND coalesce(lower(trim(a.status, ' ')), '') NOT IN ('cancelled', 'rescheduled')
            )
        ) AS is_open,
        EXISTS (
            SELECT 1 FROM appointments a
            WHERE a.appointment_id = p.appointment_id AND lower(trim(a.status, ' ')) = 'attended'
        ) AS is_attended
    FROM place p
)
SELECT
    doctor_id,
    date_trunc('week', starts_at)::TIMESTAMP AS week,
    coalesce(doctor_id IN (SELECT d.doctor_id FROM doctors d WHERE d.is_active = false AND d.doctor_id IS NOT NULL), false)
        AS is_inactive,
    coalesce(sum(length_minutes), 0) / 60 AS offered_hours,
    coalesce(sum(length_minutes) FILTER (WHERE NOT is_open), 0) / 60 AS booked_hours,
    coalesce(sum(length_minutes) FILTER (WHERE is_attended), 0) / 60 AS attended_hours,
    coalesce(sum(length_minutes) FILTER (WHERE is_open), 0) / 60 AS open_hours
FROM judged
GROUP BY ALL

-- uses: stage_appointments, stage_patients
-- Visits after which the patient attended again within 30, 90 and 180 days.
WITH v AS (
    SELECT DISTINCT appointment_id, patient_id, scheduled_for, lower(trim(location, ' ')) AS clinic,
        CASE canonical_status WHEN 'attended' THEN 'attended' ELSE 'missed' END AS outcome
    FROM stage_appointments
    WHERE patient_id IS NOT NULL AND scheduled_for IS NOT NULL
        AND (canonical_status = 'attended' OR (canonical_status = 'no_show' AND rescheduled_to_id IS NULL))
),
followed AS (
    SELECT *,
        min(CASE WHEN outcome = 'attended' THEN scheduled_for END) OVER (
            PARTITION BY patient_id ORDER BY scheduled_for
            RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS next_at,
        patient_id IN (
            SELECT patient_id FROM stage_patients
            WHERE sex = 'U' AND birth_year IS NULL AND home_location IS NULL AND patient_id IS NOT NULL
        ) AS is_walk_in
    FROM v
)
SELECT clinic, is_walk_in, outcome, horizon_days, count(*) AS observed_visits,
    count(*) FILTER (WHERE next_at <= scheduled_for + to_days(horizon_days)) AS returned_visits,
    ((20000 * count(*) FILTER (WHERE next_at <= scheduled_for + to_days(horizon_days)) + count(*)) // (2 * count(*))) / 100
        AS returned_pct
FROM followed, (VALUES (30), (90), (180)) h(horizon_days)
WHERE scheduled_for + to_days(horizon_days) <= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY clinic, is_walk_in, outcome, horizon_days

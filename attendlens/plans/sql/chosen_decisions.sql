-- uses: review_queue
-- Earliest valid decision per queued slot entered at or before the run.
SELECT appointment_id, confirmed_status, confirmed_by, confirmed_at
FROM (
    SELECT
        appointment_id,
        lower(trim(confirmed_status, ' ')) AS confirmed_status,
        confirmed_by,
        confirmed_at,
        row_number() OVER (
            PARTITION BY appointment_id
            ORDER BY confirmed_at, confirmed_by, lower(trim(confirmed_status, ' '))
        ) AS rn
    FROM review_decisions
    WHERE confirmed_at <= TIMESTAMP '2025-01-01 06:00:00'
      AND lower(trim(confirmed_status, ' ')) IN
          ('attended', 'no_show', 'rescheduled', 'cancelled_patient', 'cancelled_clinic', 'cancelled_unknown')
      AND appointment_id IN (SELECT appointment_id FROM review_queue)
) AS d
WHERE rn = 1

-- uses: stage_appointments
-- Raw statuses outside the seven canonical statuses.
SELECT raw_status, count(*) AS n_rows FROM stage_appointments
WHERE raw_status IS NOT NULL AND raw_status NOT IN
    ('attended', 'no_show', 'rescheduled', 'cancelled_patient', 'cancelled_clinic', 'cancelled_unknown', 'flagged_dq')
GROUP BY raw_status

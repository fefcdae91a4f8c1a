-- uses: stage_appointments
-- Share of cancellations without a reason per location and month.
SELECT *, CASE WHEN (cancelled_count) = 0 THEN NULL ELSE CAST((20000 * (null_reason_count) + (cancelled_count)) // (2 * (cancelled_count)) AS DOUBLE) / 100 END AS null_reason_pct
FROM (
    SELECT location, date_trunc('month', scheduled_for) AS month,
        count(*) AS cancelled_count,
        count(*) FILTER (WHERE cancel_reason IS NULL) AS null_reason_count
    FROM stage_appointments WHERE raw_status = 'cancelled'
    GROUP BY ALL
) AS c

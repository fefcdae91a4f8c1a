-- uses: fact_appointments
-- True no-show rate of intended slots by booking lead time band.
SELECT *, CASE WHEN (intended_visits) = 0 THEN NULL ELSE CAST((20000 * (true_no_show_count) + (intended_visits)) // (2 * (intended_visits)) AS DOUBLE) / 100 END AS true_no_show_rate_pct
FROM (
    SELECT lead_band,
        count(*) FILTER (WHERE is_intended_visit) AS intended_visits,
        count(*) FILTER (WHERE is_true_no_show) AS true_no_show_count
    FROM (
        SELECT *,
            CASE
                WHEN booked_at IS NULL OR scheduled_for IS NULL THEN 'unknown'
                WHEN floor(epoch_us(scheduled_for - booked_at) / 86400000000.0) <= 0 THEN 'same_day'
                WHEN floor(epoch_us(scheduled_for - booked_at) / 86400000000.0) <= 7 THEN '1_7'
                WHEN floor(epoch_us(scheduled_for - booked_at) / 86400000000.0) <= 30 THEN '8_30'
                WHEN floor(epoch_us(scheduled_for - booked_at) / 86400000000.0) <= 90 THEN '31_90'
                ELSE 'over_90'
            END AS lead_band
        FROM fact_appointments
        WHERE is_intended_visit
    ) AS f
    GROUP BY lead_band
) AS g

-- uses: fact_appointments
-- Month-over-month change of the true rate per location.
WITH m AS (
    SELECT location, appointment_month,
        CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE final_status = 'no_show')) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS naive_rate_pct,
        CASE WHEN (count(*) FILTER (WHERE is_intended_visit)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE is_true_no_show)) + (count(*) FILTER (WHERE is_intended_visit))) // (2 * (count(*) FILTER (WHERE is_intended_visit))) AS DOUBLE) / 100 END AS true_rate_pct
    FROM fact_appointments
    GROUP BY location, appointment_month
)
SELECT cur.location, cur.appointment_month, cur.naive_rate_pct, cur.true_rate_pct,
    round(cur.true_rate_pct - prev.true_rate_pct, 2) AS true_rate_change
FROM m AS cur
LEFT JOIN m AS prev
    ON prev.location IS NOT DISTINCT FROM cur.location
    AND prev.appointment_month = cur.appointment_month - INTERVAL 1 MONTH

-- uses: fact_appointments
-- True no-show rate per doctor_id, provider_name, appointment_month.
SELECT *, CASE WHEN (intended_visits) = 0 THEN NULL ELSE CAST((20000 * (true_no_show_count) + (intended_visits)) // (2 * (intended_visits)) AS DOUBLE) / 100 END AS true_no_show_rate_pct
FROM (
    SELECT doctor_id, provider_name, appointment_month,
        count(*) AS total_appointments,
        count(*) FILTER (WHERE is_intended_visit) AS intended_visits,
        count(*) FILTER (WHERE is_true_no_show) AS true_no_show_count
    FROM fact_appointments
    GROUP BY doctor_id, provider_name, appointment_month
) AS g

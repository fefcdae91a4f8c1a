-- uses: fact_appointments
-- Four unrounded steps from the naive rate to the true rate.
WITH t AS (
    SELECT
        CAST(count(*) AS DOUBLE) AS t,
        CAST(count(*) FILTER (WHERE is_intended_visit) AS DOUBLE) AS i,
        CAST(count(*) FILTER (WHERE final_status = 'no_show') AS DOUBLE) AS r,
        CAST(count(*) FILTER (WHERE is_true_no_show) AS DOUBLE) AS n
    FROM fact_appointments
)
SELECT 1 AS step_order, 'naive_rate' AS step, 100 * r / nullif(t, 0) AS value_pct FROM t
UNION ALL SELECT 2, 'not_true_no_shows', -100 * (r - n) / nullif(t, 0) FROM t
UNION ALL SELECT 3, 'denominator_change', 100 * n / nullif(i, 0) - 100 * n / nullif(t, 0) FROM t
UNION ALL SELECT 4, 'true_rate', 100 * n / nullif(i, 0) FROM t

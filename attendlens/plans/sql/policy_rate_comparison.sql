-- uses: fact_appointments
-- Per month: naive, implemented true, written-policy and human-confirmed no-show rates.
WITH f AS (
    SELECT f.*,
        CASE WHEN f.final_status = 'flagged_dq' OR (f.rescheduled_to_id IS NOT NULL
                  AND f.raw_status IS DISTINCT FROM 'rescheduled') THEN 'flagged_dq'
             ELSE f.final_status END AS policy_status,
        f.final_status = 'flagged_dq' AND l.confirmed_status IS NOT NULL AS confirmed,
        l.confirmed_status
    FROM fact_appointments AS f
    LEFT JOIN confirmed_ledger AS l ON l.appointment_id = f.appointment_id
),
c AS (
    SELECT appointment_month,
        count(*) AS total_slots,
        count(*) FILTER (WHERE final_status = 'no_show') AS raw,
        count(*) FILTER (WHERE is_true_no_show) AS tru,
        count(*) FILTER (WHERE is_intended_visit) AS intended,
        count(*) FILTER (WHERE policy_status = 'no_show') AS doc_true,
        count(*) FILTER (WHERE policy_status IN ('attended', 'no_show')) AS doc_intended,
        count(*) FILTER (WHERE CASE WHEN confirmed THEN confirmed_status = 'no_show' ELSE is_true_no_show END)
            AS conf_true,
        count(*) FILTER (WHERE CASE WHEN confirmed THEN confirmed_status IN ('attended', 'no_show')
            ELSE is_intended_visit END) AS conf_intended,
        count(*) FILTER (WHERE confirmed) AS confirmed_slots
    FROM f GROUP BY appointment_month
)
SELECT appointment_month, total_slots,
    CASE WHEN (total_slots) = 0 THEN NULL ELSE CAST((20000 * (raw) + (total_slots)) // (2 * (total_slots)) AS DOUBLE) / 100 END AS naive_rate_pct,
    CASE WHEN (intended) = 0 THEN NULL ELSE CAST((20000 * (tru) + (intended)) // (2 * (intended)) AS DOUBLE) / 100 END AS true_rate_pct,
    CASE WHEN (doc_intended) = 0 THEN NULL ELSE CAST((20000 * (doc_true) + (doc_intended)) // (2 * (doc_intended)) AS DOUBLE) / 100 END AS documented_rate_pct,
    CASE WHEN (conf_intended) = 0 THEN NULL ELSE CAST((20000 * (conf_true) + (conf_intended)) // (2 * (conf_intended)) AS DOUBLE) / 100 END AS confirmed_rate_pct,
    confirmed_slots
FROM c

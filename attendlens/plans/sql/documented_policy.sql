-- uses: fact_appointments
-- Rates under the written policy.
SELECT *, CASE WHEN (intended_visits) = 0 THEN NULL ELSE CAST((20000 * (true_no_show_count) + (intended_visits)) // (2 * (intended_visits)) AS DOUBLE) / 100 END AS true_no_show_rate_pct
FROM (
    SELECT
        count(*) AS total_slots,
        count(*) FILTER (WHERE policy_status = 'flagged_dq') AS flagged_count,
        count(*) FILTER (WHERE policy_status IN ('attended', 'no_show')) AS intended_visits,
        count(*) FILTER (WHERE policy_status = 'no_show') AS true_no_show_count
    FROM (
        SELECT CASE
            WHEN final_status = 'flagged_dq' THEN 'flagged_dq'
            WHEN rescheduled_to_id IS NOT NULL AND raw_status IS DISTINCT FROM 'rescheduled' THEN 'flagged_dq'
            ELSE final_status
        END AS policy_status
        FROM fact_appointments
    ) AS p
) AS c

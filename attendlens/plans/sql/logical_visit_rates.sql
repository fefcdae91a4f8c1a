-- uses: logical_visits
-- No-show rate at logical-visit grain.
SELECT *, CASE WHEN (visits - cancelled_visits - flagged_visits) = 0 THEN NULL ELSE CAST((20000 * (no_show_visits) + (visits - cancelled_visits - flagged_visits)) // (2 * (visits - cancelled_visits - flagged_visits)) AS DOUBLE) / 100 END AS visit_no_show_rate_pct
FROM (
    SELECT count(*) AS visits,
        count(*) FILTER (WHERE final_status LIKE 'cancelled%') AS cancelled_visits,
        count(*) FILTER (WHERE final_status = 'attended') AS attended_visits,
        count(*) FILTER (WHERE final_status = 'no_show') AS no_show_visits,
        count(*) FILTER (WHERE final_status = 'flagged_dq') AS flagged_visits
    FROM logical_visits WHERE NOT is_cycle
) AS v

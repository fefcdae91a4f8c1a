-- uses: open_queue
-- Open backlog by reason and age band.
SELECT dq_reason,
    CASE WHEN age_days < 7 THEN 'under_7' WHEN age_days <= 30 THEN '7_30'
         WHEN age_days <= 90 THEN '31_90' ELSE 'over_90' END AS age_band,
    count(*) AS open_rows
FROM open_queue
GROUP BY ALL

-- Decisions per reviewer and ISO week, with slots whose decisions disagree.
WITH d AS (
    SELECT *, lower(trim(confirmed_status, ' ')) AS s FROM review_decisions
),
changed AS (
    SELECT appointment_id FROM d
    GROUP BY appointment_id
    HAVING count(DISTINCT coalesce(s, chr(0))) > 1
)
SELECT confirmed_by,
    CAST(date_trunc('week', confirmed_at) AS TIMESTAMP) AS week,
    count(*) AS decisions,
    count(DISTINCT appointment_id) AS distinct_slots,
    count(DISTINCT CASE WHEN appointment_id IN (SELECT appointment_id FROM changed) THEN appointment_id END)
        AS changed
FROM d
GROUP BY ALL

-- Raw status spellings per clinic with their status-only mapping.
SELECT location, status, count(*) AS n_rows,
    CASE
        WHEN lower(trim(status, ' ')) = 'attended' THEN 'attended'
        WHEN lower(trim(status, ' ')) IN ('no_show', 'missed', 'no-show') THEN 'no_show'
        WHEN lower(trim(status, ' ')) = 'cancelled' THEN 'cancelled'
        WHEN lower(trim(status, ' ')) = 'rescheduled' THEN 'rescheduled'
        ELSE 'flagged_dq'
    END AS canonical_status
FROM appointments
GROUP BY location, status

-- Newest event and load time per feed, and rows loaded more than 48 hours after their event.
SELECT 'appointments' AS feed, max(booked_at) AS newest_event_at, max(loaded_at) AS newest_loaded_at,
    count(*) FILTER (WHERE booked_at IS NOT NULL AND epoch_us(loaded_at - booked_at) > 48 * 3600000000)
        AS late_rows
FROM appointments
UNION ALL
SELECT 'billing_lines', max(posted_at), max(loaded_at),
    count(*) FILTER (WHERE posted_at IS NOT NULL AND epoch_us(loaded_at - posted_at) > 48 * 3600000000)
FROM billing_lines

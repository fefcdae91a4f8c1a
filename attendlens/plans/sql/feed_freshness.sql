-- Age of each feed's newest timestamp at 2025-01-01 06:00 against its limits.
WITH n AS (
    SELECT 'appointments' AS feed, 'booked_at' AS loaded_at_field, max(booked_at) AS newest_at,
        36.0 AS warn_h, 48.0 AS error_h FROM appointments
    UNION ALL SELECT 'billing_lines', 'posted_at', max(posted_at), 48.0, 72.0 FROM billing_lines
    UNION ALL SELECT 'patients', 'registered_at', max(registered_at), 168.0, NULL FROM patients
    UNION ALL SELECT 'doctors', 'hired_at', max(hired_at), 168.0, NULL FROM doctors
)
SELECT feed, loaded_at_field, newest_at,
    epoch_us(TIMESTAMP '2025-01-01 06:00:00' - newest_at) / 3600000000.0 AS age_hours,
    CASE
        WHEN newest_at IS NULL THEN 'error'
        WHEN error_h IS NOT NULL AND epoch_us(TIMESTAMP '2025-01-01 06:00:00' - newest_at) / 3600000000.0 > error_h
            THEN 'error'
        WHEN epoch_us(TIMESTAMP '2025-01-01 06:00:00' - newest_at) / 3600000000.0 > warn_h THEN 'warn'
        ELSE 'pass'
    END AS status
FROM n

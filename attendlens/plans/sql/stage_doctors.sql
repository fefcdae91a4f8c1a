-- Staged provider roster with the inactive flag.
SELECT
    doctor_id,
    provider_name,
    lower(specialty) AS specialty,
    lower(primary_location) AS primary_location,
    CAST(hired_at AS TIMESTAMP) AS hired_at,
    is_active,
    coalesce(is_active = false, false) AS is_inactive_with_history
FROM doctors

-- Places of one provider that share time, by comparing every pair.
WITH place AS (
    SELECT *, row_number() OVER () AS n, starts_at + to_minutes(length_minutes) AS ends_at
    FROM (SELECT DISTINCT * FROM provider_slots) WHERE doctor_id IS NOT NULL AND length_minutes > 0
)
SELECT any_value(a.place_id) AS place_id, any_value(a.doctor_id) AS doctor_id, any_value(a.starts_at) AS starts_at,
    count(*) AS overlapping_places, count(b.appointment_id) AS overlapping_booked
FROM place a JOIN place b ON a.doctor_id = b.doctor_id AND a.n <> b.n AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
GROUP BY a.n

-- Ledger ids lost by a rebuild that dropped the smallest id.
WITH cur AS (
    SELECT * FROM confirmed_ledger
    WHERE appointment_id <> (SELECT min(appointment_id) FROM confirmed_ledger)
)
SELECT DISTINCT p.appointment_id,
    (SELECT count(*) FROM confirmed_ledger) AS previous_rows,
    (SELECT count(*) FROM cur) AS current_rows
FROM confirmed_ledger AS p
WHERE p.appointment_id NOT IN (SELECT appointment_id FROM cur)

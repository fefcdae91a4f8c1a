-- uses: chosen_decisions
-- Decisions this run appends: chosen decisions for slots not yet in the ledger.
SELECT appointment_id, confirmed_status, confirmed_by, confirmed_at,
    TIMESTAMP '2025-01-01 06:00:00' AS appended_at
FROM chosen_decisions
WHERE appointment_id NOT IN (SELECT appointment_id FROM confirmed_ledger)

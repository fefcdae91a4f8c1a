-- Billed lines with no scheduled slot, per service month.
SELECT date_trunc('month', service_at) AS service_month,
    count(*) AS orphan_lines,
    count(*) FILTER (WHERE appointment_id IS NULL) AS null_id_lines,
    sum(billed_amount) AS billed_total
FROM billing_lines b
WHERE b.appointment_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM appointments a WHERE a.appointment_id = b.appointment_id)
GROUP BY ALL

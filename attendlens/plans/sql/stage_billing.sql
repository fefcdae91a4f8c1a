-- Staged billing lines with line-type and cross-month flags.
SELECT
    billing_id,
    appointment_id,
    patient_id,
    lower(line_type) AS line_type,
    billed_amount,
    insurance_covered,
    patient_responsibility,
    CAST(service_at AS TIMESTAMP) AS service_at,
    CAST(posted_at AS TIMESTAMP) AS posted_at,
    coalesce(lower(line_type) = 'office_visit', false) AS is_office_visit,
    coalesce(lower(line_type) = 'no_show_fee', false) AS is_no_show_fee,
    coalesce(lower(line_type) = 'late_cancel_fee', false) AS is_late_cancel_fee,
    coalesce(
        year(posted_at) * 12 + month(posted_at) <> year(service_at) * 12 + month(service_at), false
    ) AS is_cross_month_posting
FROM billing_lines

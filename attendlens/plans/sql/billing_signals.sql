-- uses: stage_billing
-- One row per billed appointment id (NULL included).
SELECT
    appointment_id,
    bool_or(is_office_visit) AS has_office_visit_charge,
    bool_or(is_no_show_fee) AS has_no_show_fee,
    bool_or(is_late_cancel_fee) AS has_late_cancel_fee,
    sum(billed_amount) AS total_billed,
    sum(insurance_covered) AS total_insurance_covered,
    sum(patient_responsibility) AS total_patient_responsibility,
    bool_or(is_cross_month_posting) AS has_cross_month_posting,
    count(*) AS billing_line_count
FROM stage_billing
GROUP BY appointment_id

-- uses: fact_appointments
-- The streamed slot fact ends equal to the batch fact (these columns).
SELECT appointment_id, final_status, is_true_no_show, is_intended_visit, has_office_visit_charge,
    total_billed, billing_line_count
FROM fact_appointments

-- uses: fact_appointments
-- Slots whose billing contradicts the final status.
SELECT * FROM (
    SELECT appointment_id, location, final_status, total_billed,
        CASE
            WHEN final_status = 'no_show' AND has_office_visit_charge THEN 'office_visit_on_no_show'
            WHEN final_status = 'attended' AND has_no_show_fee THEN 'no_show_fee_on_attended'
            WHEN final_status = 'attended' AND has_late_cancel_fee THEN 'late_fee_on_attended'
            WHEN final_status = 'rescheduled'
                AND (has_office_visit_charge OR has_no_show_fee OR has_late_cancel_fee) THEN 'charge_on_rescheduled'
            WHEN final_status LIKE 'cancelled%' AND has_office_visit_charge THEN 'office_visit_on_cancelled'
        END AS conflict
    FROM fact_appointments
) AS c WHERE conflict IS NOT NULL

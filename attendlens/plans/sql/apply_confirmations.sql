-- uses: fact_appointments
-- The fact corrected with ledger decisions on flagged slots.
SELECT
    f.appointment_id,
    f.patient_id,
    f.appointment_month,
    CASE WHEN f.final_status = 'flagged_dq' AND l.confirmed_status IS NOT NULL
        THEN l.confirmed_status ELSE f.final_status END AS final_status,
    CASE WHEN f.final_status = 'flagged_dq' AND l.confirmed_status IS NOT NULL
        THEN l.confirmed_status = 'no_show' ELSE f.is_true_no_show END AS is_true_no_show,
    CASE WHEN f.final_status = 'flagged_dq' AND l.confirmed_status IS NOT NULL
        THEN l.confirmed_status IN ('attended', 'no_show') ELSE f.is_intended_visit END AS is_intended_visit,
    f.final_status = 'flagged_dq' AND l.confirmed_status IS NOT NULL AS is_human_confirmed
FROM fact_appointments AS f
LEFT JOIN confirmed_ledger AS l ON l.appointment_id = f.appointment_id

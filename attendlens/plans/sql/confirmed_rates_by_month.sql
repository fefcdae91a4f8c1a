-- uses: corrected_fact
-- Monthly counts and rates after human decisions.
SELECT *,
    CASE WHEN (intended_visits) = 0 THEN NULL ELSE CAST((20000 * (true_no_show_count) + (intended_visits)) // (2 * (intended_visits)) AS DOUBLE) / 100 END AS true_no_show_rate_pct,
    CASE WHEN (intended_visits) = 0 THEN NULL ELSE CAST((20000 * (attended_count) + (intended_visits)) // (2 * (intended_visits)) AS DOUBLE) / 100 END AS attended_rate_pct,
    CASE WHEN (total_appointments) = 0 THEN NULL ELSE CAST((20000 * (rescheduled_count) + (total_appointments)) // (2 * (total_appointments)) AS DOUBLE) / 100 END AS reschedule_rate_pct,
    CASE WHEN (total_appointments) = 0 THEN NULL ELSE CAST((20000 * (cancelled_patient_count + cancelled_clinic_count) + (total_appointments)) // (2 * (total_appointments)) AS DOUBLE) / 100 END AS cancellation_rate_pct
FROM (
    SELECT
        appointment_month, location, specialty, appointment_type,
        count(*) AS total_appointments,
        count(*) FILTER (WHERE is_intended_visit) AS intended_visits,
        count(*) FILTER (WHERE final_status = 'attended') AS attended_count,
        count(*) FILTER (WHERE is_true_no_show) AS true_no_show_count,
        count(*) FILTER (WHERE final_status = 'rescheduled') AS rescheduled_count,
        count(*) FILTER (WHERE final_status = 'cancelled_patient') AS cancelled_patient_count,
        count(*) FILTER (WHERE final_status = 'cancelled_clinic') AS cancelled_clinic_count,
        count(*) FILTER (WHERE final_status = 'flagged_dq') AS flagged_dq_count
    FROM corrected_fact
    GROUP BY appointment_month, location, specialty, appointment_type
) AS m

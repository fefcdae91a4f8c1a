-- uses: fact_appointments
-- Per-patient counts, rates, first and last slot and the risk tier.
SELECT
    patient_id, home_location, insurance_plan, age_band, sex,
    total_appointments, intended_visits, attended_count, true_no_show_count, rescheduled_count,
    cancelled_patient_count, cancelled_clinic_count, flagged_dq_count,
    CASE WHEN (intended_visits) = 0 THEN NULL ELSE CAST((20000 * (true_no_show_count) + (intended_visits)) // (2 * (intended_visits)) AS DOUBLE) / 100 END AS no_show_rate_pct,
    CASE WHEN (intended_visits) = 0 THEN NULL ELSE CAST((20000 * (attended_count) + (intended_visits)) // (2 * (intended_visits)) AS DOUBLE) / 100 END AS attended_rate_pct,
    CASE WHEN (total_appointments) = 0 THEN NULL ELSE CAST((20000 * (rescheduled_count) + (total_appointments)) // (2 * (total_appointments)) AS DOUBLE) / 100 END AS reschedule_rate_pct,
    last_appointment_date,
    first_appointment_date,
    CASE
        WHEN intended_visits = 0 THEN 'no_history'
        WHEN true_no_show_count * 100 >= 30 * intended_visits THEN 'high_risk'
        WHEN true_no_show_count * 100 >= 15 * intended_visits THEN 'medium_risk'
        WHEN true_no_show_count > 0 THEN 'low_risk'
        ELSE 'no_history'
    END AS engagement_risk
FROM (
    SELECT
        patient_id, home_location, insurance_plan, age_band, sex,
        count(*) AS total_appointments,
        count(*) FILTER (WHERE is_intended_visit) AS intended_visits,
        count(*) FILTER (WHERE final_status = 'attended') AS attended_count,
        count(*) FILTER (WHERE is_true_no_show) AS true_no_show_count,
        count(*) FILTER (WHERE final_status = 'rescheduled') AS rescheduled_count,
        count(*) FILTER (WHERE final_status = 'cancelled_patient') AS cancelled_patient_count,
        count(*) FILTER (WHERE final_status = 'cancelled_clinic') AS cancelled_clinic_count,
        count(*) FILTER (WHERE final_status = 'flagged_dq') AS flagged_dq_count,
        max(scheduled_for) AS last_appointment_date,
        min(scheduled_for) AS first_appointment_date
    FROM fact_appointments
    GROUP BY patient_id, home_location, insurance_plan, age_band, sex
) AS e

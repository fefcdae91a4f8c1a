-- uses: stage_appointments, reschedule_chains, billing_signals, stage_patients, stage_doctors
-- The wide slot-grain fact: chains, billing and dimension attributes, final status and flags.
SELECT
    a.*,
    c.target_appointment_id,
    c.is_chain_validated,
    c.is_broken_chain,
    c.chain_role,
    coalesce(b.has_office_visit_charge, false) AS has_office_visit_charge,
    coalesce(b.has_no_show_fee, false) AS has_no_show_fee,
    coalesce(b.has_late_cancel_fee, false) AS has_late_cancel_fee,
    coalesce(b.total_billed, 0) AS total_billed,
    coalesce(b.billing_line_count, 0) AS billing_line_count,
    CASE
        WHEN a.canonical_status = 'rescheduled' AND c.is_chain_validated IS NOT TRUE THEN 'flagged_dq'
        ELSE a.canonical_status
    END AS final_status,
    a.canonical_status = 'no_show' AND a.rescheduled_to_id IS NULL AS is_true_no_show,
    NOT (a.canonical_status LIKE 'cancelled%' OR a.is_confirmed_reschedule_origin) AS is_intended_visit,
    date_trunc('month', a.scheduled_for) AS appointment_month,
    CAST(dayofweek(a.scheduled_for) AS INTEGER) AS day_of_week,
    CAST(hour(a.scheduled_for) AS INTEGER) AS hour_of_day,
    p.birth_year,
    p.sex,
    p.insurance_plan,
    p.home_location,
    p.age_band,
    d.provider_name,
    d.specialty,
    d.primary_location,
    d.is_active AS is_active_provider,
    md5(CAST(a.appointment_id AS VARCHAR)) AS appointment_sk
FROM stage_appointments AS a
LEFT JOIN reschedule_chains AS c ON c.appointment_id = a.appointment_id
LEFT JOIN billing_signals AS b ON b.appointment_id = a.appointment_id
LEFT JOIN stage_patients AS p ON p.patient_id = a.patient_id
LEFT JOIN stage_doctors AS d ON d.doctor_id = a.doctor_id

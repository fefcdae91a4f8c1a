-- uses: stage_patients, stage_doctors, fact_appointments, review_queue, patient_engagement, reconciliation_bridge, check_origins_not_intended, check_no_show_unlinked, check_queue_ties_out
-- The sixteen data assertions with their failing row counts.
SELECT test_name, failing_rows, 'error' AS severity FROM (
    SELECT 'patients_id_unique' AS test_name, (SELECT count(*) FROM (SELECT patient_id FROM stage_patients
        WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failing_rows
    UNION ALL SELECT 'patients_id_not_null', (SELECT count(*) FROM stage_patients WHERE patient_id IS NULL)
    UNION ALL SELECT 'doctors_id_unique', (SELECT count(*) FROM (SELECT doctor_id FROM stage_doctors
        WHERE doctor_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'doctors_id_not_null', (SELECT count(*) FROM stage_doctors WHERE doctor_id IS NULL)
    UNION ALL SELECT 'fact_id_unique', (SELECT count(*) FROM (SELECT appointment_id FROM fact_appointments
        WHERE appointment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fact_id_not_null', (SELECT count(*) FROM fact_appointments WHERE appointment_id IS NULL)
    UNION ALL SELECT 'fact_patient_not_null', (SELECT count(*) FROM fact_appointments WHERE patient_id IS NULL)
    UNION ALL SELECT 'fact_patient_has_parent', (SELECT count(*) FROM fact_appointments f
        WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stage_patients
            WHERE patient_id IS NOT NULL))
    UNION ALL SELECT 'fact_status_not_null', (SELECT count(*) FROM fact_appointments WHERE final_status IS NULL)
    UNION ALL SELECT 'fact_status_accepted', (SELECT count(*) FROM fact_appointments WHERE final_status NOT IN
        ('attended', 'no_show', 'rescheduled', 'cancelled_patient', 'cancelled_clinic', 'cancelled_unknown',
         'flagged_dq'))
    UNION ALL SELECT 'queue_id_not_null', (SELECT count(*) FROM review_queue WHERE appointment_id IS NULL)
    UNION ALL SELECT 'engagement_id_unique', (SELECT count(*) FROM (SELECT patient_id FROM patient_engagement
        WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'engagement_id_not_null', (SELECT count(*) FROM patient_engagement WHERE patient_id IS NULL)
    UNION ALL SELECT 'origins_not_intended', (SELECT count(*) FROM check_origins_not_intended)
    UNION ALL SELECT 'no_show_unlinked', (SELECT count(*) FROM check_no_show_unlinked)
    UNION ALL SELECT 'queue_ties_out', (SELECT count(*) FROM check_queue_ties_out)
) AS t

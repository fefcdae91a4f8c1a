-- uses: fact_appointments, stage_patients
-- Fact rows whose patient is not in the patient feed.
SELECT appointment_id, patient_id FROM fact_appointments AS f
WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_patients AS p WHERE p.patient_id = f.patient_id)

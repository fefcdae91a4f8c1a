-- uses: stage_patients
-- Patient ids occurring more than once.
SELECT patient_id, count(*) AS n_rows FROM stage_patients
WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1

-- uses: stage_patients
-- Staged patients without a birth year.
SELECT * FROM stage_patients WHERE birth_year IS NULL

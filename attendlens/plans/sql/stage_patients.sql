-- Staged patients: case-folded attributes and the age band (age = 2024 - birth year).
SELECT
    patient_id,
    birth_year,
    upper(sex) AS sex,
    lower(insurance_plan) AS insurance_plan,
    lower(home_location) AS home_location,
    CAST(registered_at AS TIMESTAMP) AS registered_at,
    CASE
        WHEN 2024 - birth_year < 18 THEN 'under_18'
        WHEN 2024 - birth_year < 35 THEN '18_34'
        WHEN 2024 - birth_year < 50 THEN '35_49'
        WHEN 2024 - birth_year < 65 THEN '50_64'
        ELSE '65_plus'
    END AS age_band
FROM patients

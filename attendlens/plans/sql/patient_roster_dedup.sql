-- uses: stage_patients
-- One current record per patient: latest registration, ties by attributes (NULLs last).
SELECT patient_id, birth_year, sex, insurance_plan, home_location, registered_at, age_band, versions
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY patient_id) AS versions,
        row_number() OVER (
            PARTITION BY patient_id
            ORDER BY registered_at DESC NULLS LAST, insurance_plan ASC NULLS LAST, home_location ASC NULLS LAST,
                     sex ASC NULLS LAST, birth_year ASC NULLS LAST
        ) AS rn
    FROM stage_patients
) AS r WHERE rn = 1

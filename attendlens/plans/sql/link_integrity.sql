-- uses: stage_appointments
-- Forward and backward link classes per location and keyed status.
WITH fwd AS (
    SELECT l.location, l.raw_status,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM stage_appointments t WHERE t.appointment_id = l.rescheduled_to_id)
                THEN 'dangling'
            WHEN NOT EXISTS (SELECT 1 FROM stage_appointments t
                             WHERE t.appointment_id = l.rescheduled_to_id AND t.patient_id = l.patient_id)
                THEN 'cross_patient'
            WHEN NOT EXISTS (SELECT 1 FROM stage_appointments t
                             WHERE t.appointment_id = l.rescheduled_to_id AND t.patient_id = l.patient_id
                               AND t.rescheduled_from_id = l.appointment_id)
                THEN 'non_reciprocal'
            ELSE 'valid'
        END AS cls
    FROM stage_appointments l WHERE l.rescheduled_to_id IS NOT NULL
),
bwd AS (
    SELECT l.location, l.raw_status,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM stage_appointments t WHERE t.appointment_id = l.rescheduled_from_id)
                THEN 'dangling'
            WHEN NOT EXISTS (SELECT 1 FROM stage_appointments t
                             WHERE t.appointment_id = l.rescheduled_from_id AND t.patient_id = l.patient_id)
                THEN 'cross_patient'
            WHEN NOT EXISTS (SELECT 1 FROM stage_appointments t
                             WHERE t.appointment_id = l.rescheduled_from_id AND t.patient_id = l.patient_id
                               AND t.rescheduled_to_id = l.appointment_id)
                THEN 'non_reciprocal'
            ELSE 'valid'
        END AS cls
    FROM stage_appointments l WHERE l.rescheduled_from_id IS NOT NULL
),
keys AS (SELECT DISTINCT location, raw_status FROM stage_appointments),
c AS (
    SELECT k.location, k.raw_status,
        (SELECT count(*) FROM fwd WHERE fwd.location IS NOT DISTINCT FROM k.location
             AND fwd.raw_status IS NOT DISTINCT FROM k.raw_status) AS forward_links,
        (SELECT count(*) FROM fwd WHERE fwd.location IS NOT DISTINCT FROM k.location
             AND fwd.raw_status IS NOT DISTINCT FROM k.raw_status AND cls = 'valid') AS fwd_valid,
        (SELECT count(*) FROM fwd WHERE fwd.location IS NOT DISTINCT FROM k.location
             AND fwd.raw_status IS NOT DISTINCT FROM k.raw_status AND cls = 'dangling') AS fwd_dangling,
        (SELECT count(*) FROM fwd WHERE fwd.location IS NOT DISTINCT FROM k.location
             AND fwd.raw_status IS NOT DISTINCT FROM k.raw_status AND cls = 'cross_patient') AS fwd_cross_patient,
        (SELECT count(*) FROM fwd WHERE fwd.location IS NOT DISTINCT FROM k.location
             AND fwd.raw_status IS NOT DISTINCT FROM k.raw_status AND cls = 'non_reciprocal') AS fwd_non_reciprocal,
        (SELECT count(*) FROM bwd WHERE bwd.location IS NOT DISTINCT FROM k.location
             AND bwd.raw_status IS NOT DISTINCT FROM k.raw_status) AS backward_links,
        (SELECT count(*) FROM bwd WHERE bwd.location IS NOT DISTINCT FROM k.location
             AND bwd.raw_status IS NOT DISTINCT FROM k.raw_status AND cls = 'valid') AS bwd_valid,
        (SELECT count(*) FROM bwd WHERE bwd.location IS NOT DISTINCT FROM k.location
             AND bwd.raw_status IS NOT DISTINCT FROM k.raw_status AND cls = 'dangling') AS bwd_dangling,
        (SELECT count(*) FROM bwd WHERE bwd.location IS NOT DISTINCT FROM k.location
             AND bwd.raw_status IS NOT DISTINCT FROM k.raw_status AND cls = 'cross_patient') AS bwd_cross_patient,
        (SELECT count(*) FROM bwd WHERE bwd.location IS NOT DISTINCT FROM k.location
             AND bwd.raw_status IS NOT DISTINCT FROM k.raw_status AND cls = 'non_reciprocal') AS bwd_non_reciprocal
    FROM keys k
)
SELECT *, CASE WHEN (forward_links + backward_links) = 0 THEN NULL ELSE CAST((20000 * (fwd_valid + bwd_valid) + (forward_links + backward_links)) // (2 * (forward_links + backward_links)) AS DOUBLE) / 100 END AS valid_link_pct FROM c

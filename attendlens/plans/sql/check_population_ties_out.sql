-- uses: fact_appointments
-- Raw slots, fact rows and status sum.
SELECT r.raw_count, f.fact_count, f.status_sum,
    r.raw_count = f.fact_count AND f.fact_count = f.status_sum AS ties_out
FROM (SELECT count(*) AS raw_count FROM appointments) AS r,
     (SELECT count(*) AS fact_count,
             count(*) FILTER (WHERE final_status IN ('attended', 'no_show', 'rescheduled', 'cancelled_patient',
                 'cancelled_clinic', 'cancelled_unknown', 'flagged_dq')) AS status_sum
      FROM fact_appointments) AS f

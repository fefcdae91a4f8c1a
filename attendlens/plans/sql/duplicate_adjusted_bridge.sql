-- uses: fact_appointments, duplicate_slots
-- The bridge with double submissions other than the keeper removed.
SELECT *,
    CASE WHEN (total_slots) = 0 THEN NULL ELSE CAST((20000 * (raw_no_show_count) + (total_slots)) // (2 * (total_slots)) AS DOUBLE) / 100 END AS ops_dashboard_rate_pct,
    CASE WHEN (intended_visits) = 0 THEN NULL ELSE CAST((20000 * (true_no_show_count) + (intended_visits)) // (2 * (intended_visits)) AS DOUBLE) / 100 END AS true_no_show_rate_pct,
    (CASE WHEN (total_slots) = 0 THEN NULL ELSE CAST((20000 * (raw_no_show_count) + (total_slots)) // (2 * (total_slots)) AS DOUBLE) / 100 END) - (CASE WHEN (intended_visits) = 0 THEN NULL ELSE CAST((20000 * (true_no_show_count) + (intended_visits)) // (2 * (intended_visits)) AS DOUBLE) / 100 END) AS gap_pct,
    CASE WHEN (total_slots) = 0 THEN NULL ELSE CAST((20000 * (misflagged_reschedule_count) + (total_slots)) // (2 * (total_slots)) AS DOUBLE) / 100 END AS gap_misflagged_reschedules_pct,
    CASE WHEN (total_slots) = 0 THEN NULL ELSE CAST((20000 * (misflagged_cancel_count) + (total_slots)) // (2 * (total_slots)) AS DOUBLE) / 100 END AS gap_misflagged_cancels_pct,
    CASE WHEN (total_slots) = 0 THEN NULL ELSE CAST((20000 * (flagged_dq_count) + (total_slots)) // (2 * (total_slots)) AS DOUBLE) / 100 END AS gap_flagged_dq_pct,
    CASE WHEN (intended_visits + flagged_dq_count) = 0 THEN NULL ELSE CAST((20000 * (true_no_show_count + flagged_dq_count) + (intended_visits + flagged_dq_count)) // (2 * (intended_visits + flagged_dq_count)) AS DOUBLE) / 100 END AS worst_case_rate_pct,
    'implemented: unvalidated rescheduled -> flagged_dq; linked no-shows leave the numerator; flagged slots stay intended unless confirmed origins' AS policy_applied
FROM (
    SELECT
        count(*) AS total_slots,
        count(*) FILTER (WHERE is_intended_visit) AS intended_visits,
        count(*) FILTER (WHERE final_status = 'attended') AS attended_count,
        count(*) FILTER (WHERE final_status = 'no_show') AS raw_no_show_count,
        count(*) FILTER (WHERE is_true_no_show) AS true_no_show_count,
        count(*) FILTER (WHERE final_status = 'rescheduled') AS rescheduled_count,
        count(*) FILTER (WHERE final_status = 'cancelled_patient') AS cancelled_patient_count,
        count(*) FILTER (WHERE final_status = 'cancelled_clinic') AS cancelled_clinic_count,
        count(*) FILTER (WHERE final_status = 'cancelled_unknown') AS cancelled_unknown_count,
        count(*) FILTER (WHERE final_status = 'flagged_dq') AS flagged_dq_count,
        count(*) FILTER (WHERE final_status = 'no_show' AND rescheduled_to_id IS NOT NULL)
            AS misflagged_reschedule_count,
        count(*) FILTER (WHERE final_status = 'no_show' AND cancel_reason IS NOT NULL)
            AS misflagged_cancel_count
    FROM fact_appointments WHERE appointment_id NOT IN (SELECT appointment_id FROM duplicate_slots WHERE NOT is_keeper)
) AS t

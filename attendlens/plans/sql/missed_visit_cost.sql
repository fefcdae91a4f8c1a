-- uses: latest_slots, duplicate_slots, usual_charges
-- Idle hours, lost charges and no-show fees of missed visits per clinic and month.
SELECT lower(trim(location, ' ')) AS clinic, CAST(date_trunc('month', scheduled_for) AS TIMESTAMP) AS month,
    count(*) AS missed_visits,
    coalesce(sum((SELECT sum(length_minutes) FROM (SELECT DISTINCT * FROM provider_slots) p
        WHERE p.appointment_id = s.appointment_id)), 0) / 60 AS idle_hours,
    coalesce(sum((SELECT max(expected_amount) FROM usual_charges u
        WHERE u.appointment_type IS NOT DISTINCT FROM s.appointment_type)), 0) AS expected_charges,
    coalesce(sum((SELECT sum(billed_amount) FROM (SELECT DISTINCT * FROM billing_lines) b
        WHERE b.appointment_id = s.appointment_id AND lower(trim(line_type, ' ')) = 'no_show_fee')), 0) AS fees_charged,
    expected_charges - fees_charged AS net_loss
FROM latest_slots s
WHERE canonical_status = 'no_show' AND rescheduled_to_id IS NULL
    AND NOT EXISTS (SELECT 1 FROM duplicate_slots d WHERE d.appointment_id = s.appointment_id AND NOT is_keeper)
GROUP BY 1, 2

-- uses: stage_doctors
-- Slot volume of providers flagged inactive.
SELECT d.doctor_id, d.provider_name,
    count(a.appointment_id) AS slot_count,
    min(a.scheduled_for) AS first_slot,
    max(a.scheduled_for) AS last_slot
FROM stage_doctors d
LEFT JOIN appointments a ON a.doctor_id = d.doctor_id
WHERE d.is_inactive_with_history
GROUP BY d.doctor_id, d.provider_name

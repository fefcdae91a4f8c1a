-- Hashed key per distinct slot id.
SELECT DISTINCT appointment_id, md5(CAST(appointment_id AS VARCHAR)) AS appointment_sk FROM appointments

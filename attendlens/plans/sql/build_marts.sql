-- uses: fact_appointments, no_show_by_month, patient_engagement, review_queue, reconciliation_bridge
-- Rows each mart holds after a build (the published queue is never marked reviewed).
SELECT 'fact_appointments' AS mart, (SELECT count(*) FROM fact_appointments) AS row_count
UNION ALL SELECT 'no_show_by_month', (SELECT count(*) FROM no_show_by_month)
UNION ALL SELECT 'patient_engagement', (SELECT count(*) FROM patient_engagement)
UNION ALL SELECT 'review_queue', (SELECT count(*) FROM review_queue)
UNION ALL SELECT 'confirmed_reviews', (SELECT count(*) FROM review_queue WHERE is_reviewed)
UNION ALL SELECT 'reconciliation_bridge', (SELECT count(*) FROM reconciliation_bridge)

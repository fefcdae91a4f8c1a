-- uses: reconciliation_bridge, review_queue
-- Bridge flagged count against the queue size; a row only when they differ.
SELECT * FROM (
    SELECT b.bridge_count, q.actual_count, abs(b.bridge_count - q.actual_count) AS discrepancy
    FROM (SELECT flagged_dq_count AS bridge_count FROM reconciliation_bridge) AS b,
         (SELECT count(appointment_id) AS actual_count FROM review_queue) AS q
) AS t
WHERE discrepancy > 0

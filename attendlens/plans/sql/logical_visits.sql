-- uses: reschedule_chains, fact_appointments
-- Logical visits: walk validated links from each root for at most 20 edges; rootless cycles once each.
WITH RECURSIVE
e AS (
    SELECT appointment_id AS src, min(target_appointment_id) AS dst
    FROM reschedule_chains WHERE is_chain_validated GROUP BY appointment_id
),
entered AS (SELECT DISTINCT target_appointment_id AS id FROM reschedule_chains WHERE is_chain_validated),
nodes AS (SELECT DISTINCT appointment_id AS id FROM fact_appointments),
roots AS (SELECT id FROM nodes WHERE id NOT IN (SELECT id FROM entered)),
status AS (SELECT appointment_id AS id, min(final_status) AS final_status FROM fact_appointments GROUP BY 1),
walk(root, pos, hops) AS (
    SELECT id, id, 0 FROM roots
    UNION ALL
    SELECT w.root, e.dst, w.hops + 1 FROM walk AS w JOIN e ON e.src = w.pos WHERE w.hops < 20
),
last AS (SELECT root, arg_max(pos, hops) AS pos, max(hops) AS hops FROM walk GROUP BY root),
reached AS (SELECT DISTINCT pos AS id FROM walk),
cyc(start, pos, steps) AS (
    SELECT src, src, 0 FROM e WHERE src NOT IN (SELECT id FROM reached)
    UNION ALL
    SELECT c.start, e.dst, c.steps + 1 FROM cyc AS c JOIN e ON e.src = c.pos WHERE c.steps < 64
),
cycles AS (SELECT DISTINCT min(pos) AS root_id FROM cyc GROUP BY start)
SELECT l.root AS root_id, l.pos AS last_id, CAST(l.hops AS INTEGER) AS hops, s.final_status,
    false AS is_cycle, l.hops = 20 AND l.pos IN (SELECT src FROM e) AS is_truncated
FROM last AS l LEFT JOIN status AS s ON s.id = l.pos
UNION ALL
SELECT root_id, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), true, false FROM cycles

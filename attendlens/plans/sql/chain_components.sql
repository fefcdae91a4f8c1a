-- Slots connected by any existing reschedule link, as components of two or more.
WITH RECURSIVE
ids AS (SELECT DISTINCT appointment_id AS id FROM appointments),
links AS (
    SELECT appointment_id AS a, rescheduled_to_id AS b FROM appointments WHERE rescheduled_to_id IS NOT NULL
    UNION SELECT appointment_id, rescheduled_from_id FROM appointments WHERE rescheduled_from_id IS NOT NULL
),
edges AS (
    SELECT a, b FROM links WHERE b IN (SELECT id FROM ids)
    UNION SELECT b, a FROM links WHERE b IN (SELECT id FROM ids)
),
reach(node, other) AS (
    SELECT DISTINCT a, a FROM edges
    UNION
    SELECT r.node, e.b FROM reach AS r JOIN edges AS e ON e.a = r.other
),
comp AS (SELECT node, min(other) AS component_id, count(DISTINCT other) AS component_size FROM reach GROUP BY node)
SELECT node AS appointment_id, component_id, component_size FROM comp WHERE component_size >= 2

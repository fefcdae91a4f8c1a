-- uses: logical_visits
-- Logical visits per chain length and outcome.
SELECT hops, final_status, count(*) AS visits FROM logical_visits WHERE NOT is_cycle GROUP BY ALL

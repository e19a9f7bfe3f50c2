-- The longest chain above each of the enclosing query's `nodes` that no cycle holds up.
WITH RECURSIVE free AS MATERIALIZED (FROM nodes ANTI JOIN {{_stuck}} USING (run_id, node)), chains AS (
    SELECT run_id, node, 0 AS level FROM free
    UNION
    SELECT e.run_id, e.node, level + 1
    FROM chains c JOIN (FROM edges SEMI JOIN free USING (run_id, node)) e ON e.run_id = c.run_id AND e.parent = c.node
)
SELECT run_id, node, max(level) AS level FROM chains GROUP BY ALL

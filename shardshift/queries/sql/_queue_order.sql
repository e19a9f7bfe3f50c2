-- Plays a first-in-first-out queue through the enclosing query's `nodes` and `edges`, one node per step.
WITH RECURSIVE needs AS MATERIALIZED (
    SELECT run_id, node, coalesce(list(parent) FILTER (parent IS NOT NULL), []) AS parents
    FROM nodes LEFT JOIN edges USING (run_id, node)
    GROUP BY ALL
), queue AS (
    SELECT run_id, list(node ORDER BY node) AS entered, 0 AS departed FROM needs WHERE parents = [] GROUP BY run_id
    UNION ALL
    SELECT q.run_id,
           entered || coalesce(list(n.node ORDER BY n.node) FILTER (list_has_all(entered[:departed + 1], parents)), []),
           departed + 1
    FROM queue q
    LEFT JOIN edges e ON e.run_id = q.run_id AND e.parent = entered[departed + 1]
    LEFT JOIN needs n ON n.run_id = q.run_id AND n.node = e.node
    WHERE departed < len(entered)
    GROUP BY q.run_id, entered, departed
)
SELECT run_id, unnest(entered) AS node, generate_subscripts(entered, 1)::INT AS position, departed AS total
FROM queue
SEMI JOIN (SELECT run_id, count(*) AS departed FROM nodes GROUP BY run_id) USING (run_id, departed)

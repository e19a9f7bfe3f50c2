WITH nodes AS MATERIALIZED (SELECT run_id, rel_oid AS node, source_oid FROM {{_planned}}), edges AS MATERIALIZED (
    SELECT DISTINCT c.run_id, p.node AS parent, c.node
    FROM cat_constraints
    JOIN nodes c ON c.source_oid = conrelid
    JOIN nodes p ON p.source_oid = confrelid AND p.run_id = c.run_id
    WHERE contype = 'f' AND conrelid <> confrelid
)
SELECT run_id, node AS rel_oid, position AS load_order, count(parent) AS parent_count, level AS load_level
FROM {{_queue_order}}
JOIN {{_levels}} USING (run_id, node)
LEFT JOIN edges USING (run_id, node)
GROUP BY ALL

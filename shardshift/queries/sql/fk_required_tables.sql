WITH RECURSIVE reached (run_id, rel_oid, hops) USING KEY (run_id, rel_oid) AS (
    SELECT run_id, source_oid, 0 FROM {{_sources}}
    UNION ALL
    SELECT DISTINCT r.run_id, conrelid, r.hops + 1
    FROM reached r
    JOIN cat_constraints ON contype = 'f' AND confrelid = r.rel_oid
    ANTI JOIN recurring.reached known ON known.run_id = r.run_id AND known.rel_oid = conrelid
)
SELECT run_id, rel_oid, hops, schema_name, rel_name, is_colocated
FROM reached
LEFT JOIN cat_relations USING (rel_oid)
WHERE hops > 0

WITH edges AS MATERIALIZED {{_run_view_edges}}, stuck AS MATERIALIZED {{_stuck}}
SELECT run_id, node AS view_oid, schema_name, rel_name AS view_name,
       (SELECT count(*) FROM edges e JOIN stuck p ON p.run_id = e.run_id AND p.node = e.parent
        WHERE e.run_id = s.run_id AND e.node = s.node) AS waits_for
FROM stuck s
JOIN cat_relations ON rel_oid = node

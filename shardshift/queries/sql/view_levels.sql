WITH nodes AS MATERIALIZED (SELECT 0 AS run_id, rel_oid AS node, db_id FROM cat_relations WHERE relkind = 'v'),
edges AS MATERIALIZED (
    SELECT 0 AS run_id, read_oid AS parent, reader_oid AS node
    FROM {{_reads}} WHERE relkind = 'v' AND read_oid IN (SELECT node FROM nodes)
)
SELECT node AS view_oid, db_id, count(parent) AS dependency_count, level AS view_level
FROM nodes
LEFT JOIN {{_levels}} USING (run_id, node)
LEFT JOIN edges USING (run_id, node)
GROUP BY ALL

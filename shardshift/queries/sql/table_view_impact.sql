WITH RECURSIVE reads AS MATERIALIZED (FROM {{_reads}} WHERE relkind = 'v'),
reached (table_oid, node, hops) USING KEY (table_oid, node) AS (
    SELECT rel_oid, rel_oid, 0 FROM cat_relations WHERE relkind = 'r' AND is_colocated
    UNION ALL
    SELECT DISTINCT r.table_oid, reader_oid, r.hops + 1
    FROM reached r
    JOIN reads ON read_oid = r.node
    ANTI JOIN recurring.reached known ON known.table_oid = r.table_oid AND known.node = reader_oid
)
SELECT table_oid, count(*) FILTER (hops = 1) AS direct_views, count(*) - 1 AS all_views, max(hops) AS max_hops
FROM reached
GROUP BY table_oid

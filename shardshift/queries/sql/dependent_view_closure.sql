WITH RECURSIVE reads AS MATERIALIZED (FROM {{_reads}} WHERE relkind = 'v'),
reached (run_id, view_oid, hops) USING KEY (run_id, view_oid) AS (
    SELECT DISTINCT run_id, reader_oid, 1 FROM {{_sources}} JOIN reads ON read_oid = source_oid
    UNION ALL
    SELECT DISTINCT r.run_id, reader_oid, r.hops + 1
    FROM reached r
    JOIN reads ON read_oid = r.view_oid
    ANTI JOIN recurring.reached known ON known.run_id = r.run_id AND known.view_oid = reader_oid
)
SELECT run_id, view_oid, schema_name, rel_name AS view_name, hops FROM reached JOIN cat_relations ON rel_oid = view_oid

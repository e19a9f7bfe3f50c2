SELECT above.*, direct.run_id IS NOT NULL AS also_direct
FROM (
    SELECT run_id, reader_oid AS matview_oid, count(*) AS views_read, min(view_oid) AS first_view_oid
    FROM {{dependent_view_closure}} JOIN {{_reads}} ON read_oid = view_oid AND relkind = 'm'
    GROUP BY ALL
) above
LEFT JOIN {{blocking_matviews}} direct USING (run_id, matview_oid)

WITH members AS (
    SELECT run_id, IF(resuming, 'backup', 'table') AS kind, source_oid AS rel_oid,
           row_number() OVER (PARTITION BY run_id, resuming ORDER BY load_order) AS position
    FROM {{_planned}} JOIN {{fk_load_order}} USING (run_id, rel_oid)
    UNION ALL
    SELECT run_id, 'view', view_oid, create_order FROM {{view_create_order}}
)
SELECT run_id, kind, IF(capture_mode = 'per-object', position, ceil(position / batch_size))::INT AS batch_no,
       list(dump_pattern ORDER BY position) AS patterns
FROM members
JOIN migration_runs USING (run_id)
JOIN {{identifier_forms}} USING (rel_oid)
WHERE batch_size > 0
GROUP BY ALL

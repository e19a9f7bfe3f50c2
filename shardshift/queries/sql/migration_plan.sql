SELECT run_id, rel_oid, load_order, (count(*) OVER (PARTITION BY run_id))::INT AS table_total, schema_name, rel_name,
       source_oid, resuming, backup_name, source_rows AS row_count,
       CASE WHEN source_rows >= 100000 THEN 'copy' WHEN source_rows <> 0 THEN 'insert'
            WHEN source_rows = 0 THEN 'skip' END AS copy_method,
       IF(no_analyze, NULL, attrelid IS NOT NULL) AS had_statistics,
       coalesce(had_statistics, false) AS will_analyze
FROM {{_planned}}
JOIN {{_accepted_runs}} USING (run_id)
JOIN {{fk_load_order}} USING (run_id, rel_oid)
LEFT JOIN (SELECT DISTINCT attrelid FROM cat_attributes WHERE stats IS NOT NULL) ON attrelid = source_oid

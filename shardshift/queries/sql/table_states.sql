SELECT run_id, schema_name, rel_name, backup_name,
       CASE WHEN relkind = 'r' AND backup_oid IS NOT NULL THEN 'phase1_done'
            WHEN relkind = 'r' THEN IF(is_colocated, 'ready', 'complete')
            WHEN backup_oid IS NOT NULL THEN 'corrupt' ELSE 'missing' END AS state
FROM {{_requests}}

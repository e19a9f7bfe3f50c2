SELECT run_id, schema_name, rel_name,
       IF(relkind = 'r', IF(is_colocated IS FALSE, 'ok', 'still_colocated'), 'not_found') AS layout_check,
       IF(relkind = 'r', live_rows, NULL) AS target_rows, backup_rows,
       CASE WHEN backup_oid IS NULL THEN 'no_backup' WHEN target_rows IS NULL OR backup_rows IS NULL THEN 'unknown'
            WHEN target_rows = backup_rows THEN 'match' ELSE 'mismatch' END AS count_check,
       layout_check = 'ok' AND count_check = 'match' AS may_drop_backup
FROM {{_requests}}

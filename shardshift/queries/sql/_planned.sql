SELECT *, NOT is_colocated AS resuming,
       IF(is_colocated, rel_oid, backup_oid) AS source_oid,
       IF(is_colocated, rel_name, backup_name) AS source_name,
       IF(is_colocated, live_rows, backup_rows) AS source_rows
FROM {{_requests}}
WHERE relkind = 'r' AND (is_colocated OR NOT is_colocated AND backup_oid IS NOT NULL)

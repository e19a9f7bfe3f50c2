SELECT b.rel_oid AS backup_oid, b.db_id, t.rel_oid AS table_oid,
       CASE WHEN t.rel_oid IS NULL THEN 'orphaned' WHEN t.is_colocated IS FALSE THEN 'resumable'
            ELSE 'name_clash' END AS finding,
       b.live_rows AS backup_rows
FROM cat_relations b
LEFT JOIN (FROM cat_relations JOIN {{_backup_of_name}} USING (rel_name) WHERE relkind = 'r') t
       ON t.db_id = b.db_id AND t.schema_name = b.schema_name AND t.backup_name = b.rel_name
WHERE b.relkind = 'r' AND ends_with(b.rel_name, '_colocated_bak')
QUALIFY row_number() OVER (PARTITION BY b.rel_oid ORDER BY t.rel_oid) = 1

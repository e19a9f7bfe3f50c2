SELECT p.*, n.backup_name, t.rel_oid, t.relkind, t.is_colocated, t.live_rows,
       b.rel_oid AS backup_oid, b.live_rows AS backup_rows
FROM {{parse_table_list}} p
JOIN migration_runs r USING (run_id)
JOIN {{_backup_of_name}} n ON n.rel_name = p.rel_name
LEFT JOIN cat_relations t ON t.db_id = r.db_id AND t.schema_name = p.schema_name AND t.rel_name = p.rel_name
LEFT JOIN cat_relations b
       ON b.db_id = r.db_id AND b.schema_name = p.schema_name AND b.rel_name = n.backup_name AND b.relkind = 'r'

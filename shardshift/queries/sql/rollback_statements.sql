WITH forms AS {{identifier_forms}}
SELECT p.run_id, p.rel_oid, backup_oid,
       'DROP TABLE IF EXISTS ' || t.quoted_name AS drop_sql,
       'ALTER TABLE ' || b.quoted_name || ' RENAME TO "' || replace(rel_name, '"', '""') || '"' AS rename_sql,
       live_rows AS rows_discarded, backup_rows AS rows_restored
FROM {{_planned}} p
JOIN migration_runs USING (run_id)
JOIN forms t ON t.rel_oid = p.rel_oid
JOIN forms b ON b.rel_oid = backup_oid
WHERE resuming AND NOT no_rollback

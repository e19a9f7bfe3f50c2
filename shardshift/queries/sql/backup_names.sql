SELECT rel_oid, strlen(rel_name)::INT AS name_bytes, backup_name, backup_name <> rel_name || '_colocated_bak' AS shortened,
       EXISTS (FROM cat_relations o
               WHERE o.db_id = t.db_id AND o.schema_name = t.schema_name AND o.rel_name = n.backup_name) AS name_taken
FROM cat_relations t
JOIN {{_backup_of_name}} n USING (rel_name)
WHERE relkind = 'r'

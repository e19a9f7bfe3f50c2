WITH sources AS {{_sources}}
SELECT run_id, con_oid, conname, conrelid AS child_oid, schema_name || '.' || rel_name AS child_name,
       confrelid AS parent_oid
FROM sources s
JOIN cat_constraints ON contype = 'f' AND confrelid = source_oid
LEFT JOIN cat_relations ON rel_oid = conrelid
WHERE NOT EXISTS (FROM sources o WHERE o.run_id = s.run_id AND o.source_oid = conrelid)

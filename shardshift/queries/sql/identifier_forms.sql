SELECT rel_oid,
       array_to_string(['"' || replace(n, '"', '""') || '"' FOR n IN [schema_name, rel_name]], '.') AS quoted_name,
       array_to_string(
           [IF(regexp_full_match(n, '[a-z_][a-z0-9_$]*'), n, '"' || n || '"') FOR n IN [schema_name, rel_name]], '.'
       ) AS dump_pattern,
       replace(schema_name || '.' || rel_name, '.', '_') AS file_stem,
       count(*) OVER (PARTITION BY db_id, relkind, file_stem) > 1 AS stem_clash
FROM cat_relations
WHERE relkind IN ('r', 'v')

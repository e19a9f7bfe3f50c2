SELECT rel_oid,
       coalesce(list(attname ORDER BY attnum) FILTER (attname IS NOT NULL), []) AS column_names,
       coalesce(string_agg('"' || replace(attname, '"', '""') || '"', ', ' ORDER BY attnum), '') AS column_list,
       IF(count(attname) > 0, 'ok', 'no_columns') AS status
FROM cat_relations
LEFT JOIN cat_attributes
       ON attrelid = rel_oid AND attnum > 0 AND NOT attisdropped AND (attgenerated IS NULL OR attgenerated = '')
WHERE relkind = 'r'
GROUP BY rel_oid

WITH keys AS (
    FROM cat_constraints WHERE contype = 'p' QUALIFY con_oid = min(con_oid) OVER (PARTITION BY conrelid)
), items AS (
    SELECT conrelid, unnest(conkey) AS attnum, generate_subscripts(conkey, 1) AS position FROM keys
)
SELECT rel_oid,
       coalesce(list(attname ORDER BY position) FILTER (attname IS NOT NULL), []) AS key_columns,
       IF(count(attname) > 0, 'ok', 'no_key') AS status
FROM cat_relations
LEFT JOIN items i ON conrelid = rel_oid AND position <= IF(num_hash_key_columns > 0, num_hash_key_columns, 1e9)
LEFT JOIN cat_attributes a ON attrelid = rel_oid AND a.attnum = i.attnum AND NOT attisdropped
WHERE relkind = 'r'
GROUP BY rel_oid

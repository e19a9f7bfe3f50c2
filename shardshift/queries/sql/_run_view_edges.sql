SELECT run_id, view_oid AS parent, reader_oid AS node, c.schema_name || '.' || view_name AS parent_name
FROM {{dependent_view_closure}} c
JOIN {{_reads}} ON read_oid = view_oid AND relkind = 'v'

SELECT run_id, reader_oid AS matview_oid, schema_name, rel_name AS matview_name, count(*) AS sources_read
FROM {{_sources}}
JOIN {{_reads}} ON read_oid = source_oid AND relkind = 'm'
GROUP BY ALL

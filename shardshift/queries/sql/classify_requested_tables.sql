SELECT r.run_id, r.schema_name, r.rel_name, r.rel_oid,
       CASE WHEN r.rel_oid IS NULL THEN 'missing' WHEN r.relkind <> 'r' THEN 'not_table'
            WHEN r.is_colocated IS NULL THEN 'unknown_layout' WHEN p.resuming THEN 'resume'
            WHEN NOT p.resuming THEN 'migrate' ELSE 'skip' END AS action,
       p.source_oid, p.source_name
FROM {{_requests}} r
LEFT JOIN {{_planned}} p USING (run_id, list_no)

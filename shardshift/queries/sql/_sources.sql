SELECT DISTINCT run_id, source_oid FROM {{_planned}}

WITH succeeded AS (
    FROM run_tasks
    WHERE ended_at IS NOT NULL AND (coalesce(error_code, error_text) IS NULL OR error_code IN ('42710', '42P07'))
)
SELECT run_id, rel_oid AS view_oid, min(ended_at) AS dropped_at,
       run_id IN (SELECT run_id FROM migration_runs WHERE NOT no_rollback) AS auto_restore
FROM (FROM succeeded WHERE kind = 'drop_view')
ANTI JOIN (FROM succeeded WHERE kind = 'create_view') USING (run_id, rel_oid)
GROUP BY run_id, rel_oid

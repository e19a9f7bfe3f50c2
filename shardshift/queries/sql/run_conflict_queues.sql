WITH RECURSIVE touched AS MATERIALIZED (
    FROM (SELECT run_id, unnest([rel_oid, source_oid]) AS rel_oid FROM {{_planned}}
          UNION
          SELECT run_id, view_oid FROM {{dependent_view_closure}})
    SEMI JOIN (FROM {{_accepted_runs}} WHERE do_execute) USING (run_id)
), neighbours AS MATERIALIZED (
    SELECT DISTINCT a.run_id, b.run_id AS other FROM touched a JOIN touched b USING (rel_oid)
), reached AS (
    SELECT DISTINCT run_id AS start, run_id FROM touched
    UNION
    SELECT start, other FROM reached JOIN neighbours USING (run_id)
)
SELECT run_id, queue_id, (row_number() OVER (PARTITION BY queue_id ORDER BY started_at, run_id))::INT AS turn,
       (count(*) OVER (PARTITION BY queue_id))::INT AS queue_runs
FROM (SELECT run_id, min(start) AS queue_id FROM reached GROUP BY run_id)
JOIN migration_runs USING (run_id)

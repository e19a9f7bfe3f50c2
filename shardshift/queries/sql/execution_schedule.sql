WITH planned AS MATERIALIZED (
    FROM {{migration_plan}} WHERE run_id IN (SELECT run_id FROM migration_runs WHERE do_execute)
), planned_views AS MATERIALIZED (
    FROM {{migration_plan_views}} SEMI JOIN planned USING (run_id)
), refused AS (
    SELECT run_id FROM {{_planned}} SEMI JOIN planned USING (run_id)
    GROUP BY run_id HAVING count(DISTINCT resuming) = 2 OR bool_or(NOT resuming AND backup_oid IS NOT NULL)
), steps AS (
    SELECT run_id, [1, drop_order] AS place, 'drop_view' AS action, schema_name, view_name AS object_name
    FROM planned_views WHERE run_id NOT IN (SELECT run_id FROM planned WHERE resuming)
    UNION ALL
    SELECT run_id, [2, load_order, unnest(range(7))],
           unnest([IF(resuming, 'truncate', 'rename'), IF(resuming, NULL, 'create_shell'), nullif(copy_method, 'skip'),
                   'post_create', 'verify', 'drop_backup', IF(will_analyze, 'analyze', NULL)]),
           schema_name, rel_name
    FROM planned
    UNION ALL
    SELECT run_id, [3, create_order], 'create_view', schema_name, view_name FROM planned_views
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY place))::INT AS step_no, action, schema_name, object_name
FROM steps ANTI JOIN refused USING (run_id)
WHERE action IS NOT NULL
UNION ALL
SELECT run_id, 1, 'refuse', NULL, NULL FROM refused

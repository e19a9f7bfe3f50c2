SELECT run_id, NOT do_execute AS dry_run, copy_threads, NOT no_analyze AS analyze_if_had_stats, table_names,
       coalesce(views_create, []) AS views_create, coalesce(views_drop, []) AS views_drop, any_resuming, any_analyze
FROM migration_runs
JOIN (
    SELECT run_id, list(schema_name || '.' || rel_name ORDER BY load_order) AS table_names,
           bool_or(resuming) AS any_resuming, bool_or(will_analyze) AS any_analyze
    FROM {{migration_plan}} GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, list(schema_name || '.' || view_name ORDER BY create_order) AS views_create,
           list(schema_name || '.' || view_name ORDER BY drop_order) AS views_drop
    FROM {{migration_plan_views}} GROUP BY run_id
) USING (run_id)

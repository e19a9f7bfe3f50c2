WITH steps AS (
    SELECT *, coalesce(error_code IN ('42710', '42P07'), false) AS skipped,
           NOT skipped AND coalesce(error_code, error_text) IS NOT NULL AS failed
    FROM run_tasks WHERE kind IN ('index', 'ddl', 'create_view')
)
SELECT run_id, count(ended_at) FILTER (NOT skipped AND NOT failed) AS applied_steps,
       count(*) FILTER (skipped) AS skipped_steps, count(*) FILTER (failed) AS failed_steps,
       count(*) - applied_steps - skipped_steps - failed_steps AS unfinished_steps,
       first(task_id ORDER BY started_at, task_id) FILTER (failed) AS first_failed_task,
       first(error_code ORDER BY started_at, task_id) FILTER (failed) AS first_error_code
FROM steps
GROUP BY run_id

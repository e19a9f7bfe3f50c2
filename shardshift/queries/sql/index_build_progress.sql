WITH builds AS (
    SELECT task_id, greatest(coalesce(total_rows, 0), 1) AS estimate FROM run_tasks WHERE kind = 'index'
), polls AS (
    SELECT *, IF(tuples_total > 0, tuples_total, estimate) AS total
    FROM builds LEFT JOIN (FROM {{_task_polls}} WHERE side = 'dst') USING (task_id)
)
SELECT task_id, least(coalesce(tuples_done, 0), total) AS rows_done,
       greatest(estimate, max(total) OVER (PARTITION BY task_id)) AS rows_total,
       concat_ws(', ', nullif(phase, ''),
                 IF(partitions_total > 0, 'partitions ' || coalesce(partitions_done, 0) || '/' || partitions_total, NULL),
                 nullif(regexp_replace(command, '^[\s\v]+|[\s\v]+$', '', 'g'), '')) AS detail
FROM polls
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY polled_at DESC) = 1

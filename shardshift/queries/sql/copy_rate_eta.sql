WITH rates AS (
    SELECT task_id, polled_at, tuples_processed AS rows_done,
           (tuples_processed - lag(tuples_processed) OVER task)
           / (date_diff('microsecond', lag(polled_at) OVER task, polled_at) / 1e6) AS rows_per_second
    FROM {{_copy_polls}}
    WHERE side = 'dst' AND tuples_processed IS NOT NULL
    WINDOW task AS (PARTITION BY task_id ORDER BY polled_at)
)
SELECT rates.*,
       IF(rows_per_second > 0, greatest(estimated_rows - rates.rows_done, 0) / rows_per_second, NULL) AS eta_seconds
FROM rates
JOIN {{copy_progress}} USING (task_id)

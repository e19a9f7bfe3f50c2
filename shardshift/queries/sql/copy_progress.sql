WITH seen AS (
    SELECT task_id, side, arg_max(p, polled_at) AS now, max(tuples_processed) AS peak, bool_or(status = 'ERROR') AS erred
    FROM {{_copy_polls}} p GROUP BY task_id, side
), buckets AS (
    SELECT task_id, coalesce(total_rows, 0) AS total, num_buckets AS n, coalesce(bucket_no, 0) AS b
    FROM run_tasks WHERE kind = 'copy'
)
SELECT task_id, coalesce(side, 'none') AS side, coalesce(now.status, 'PENDING') AS status,
       coalesce(now.tuples_processed, 0) AS rows_done,
       IF(n >= 1, total // n + (b < total % n)::INT, total) AS estimated_rows,
       greatest(1, estimated_rows, coalesce(peak, 0)) AS rows_total,
       IF(now.bytes_total > 0, 100::DOUBLE * coalesce(now.bytes_processed, 0) / now.bytes_total, NULL) AS bytes_pct,
       coalesce(erred, false) AS failed
FROM buckets
LEFT JOIN seen USING (task_id)

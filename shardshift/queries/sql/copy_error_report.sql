SELECT run_id, rel_oid, list(bucket ORDER BY bucket, task_id) AS failed_buckets,
       'Parallel COPY failed: ' || string_agg('bucket ' || bucket || ': ' || reason, ', ' ORDER BY bucket, task_id) AS message
FROM (SELECT *, coalesce(bucket_no, 0) AS bucket, coalesce(error_text, error_code) AS reason FROM run_tasks)
WHERE kind = 'copy' AND reason IS NOT NULL
GROUP BY run_id, rel_oid

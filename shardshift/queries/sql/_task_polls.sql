SELECT DISTINCT task_id, side, p.* REPLACE (IF(status <> '', status, 'IN PROGRESS') AS status)
FROM (SELECT *, unnest(['dst', 'src']) AS side, unnest([dst_pid, src_pid]) AS pid FROM run_tasks)
JOIN progress_polls p USING (run_id, pid)
WHERE polled_at >= started_at AND (ended_at IS NULL OR polled_at <= ended_at)

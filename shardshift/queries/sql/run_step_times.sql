SELECT run_id, step, count(*) AS tasks, count(*) - count(ended_at) AS unfinished_tasks,
       coalesce(sum(date_diff('microsecond', started_at, ended_at)), 0) / 1e6 AS busy_seconds,
       date_diff('microsecond', min(started_at), max(ended_at)) / 1e6 AS elapsed_seconds
FROM (SELECT *, unnest([kind, 'total']) AS step FROM run_tasks)
GROUP BY run_id, step

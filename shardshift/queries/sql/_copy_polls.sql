-- Each copy task's polls of its preferred side, up to that side's first SUCCESS.
FROM {{_task_polls}} SEMI JOIN (FROM run_tasks WHERE kind = 'copy') USING (task_id)
QUALIFY side = min(side) OVER (PARTITION BY task_id)
    AND polled_at <= coalesce(min(polled_at) FILTER (status = 'SUCCESS') OVER (PARTITION BY task_id, side), polled_at)

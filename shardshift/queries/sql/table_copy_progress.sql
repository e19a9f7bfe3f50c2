WITH buckets AS (
    SELECT run_id, rel_oid, rows_done AS done, rows_total AS total,
           CASE WHEN failed OR coalesce(error_code, error_text) IS NOT NULL THEN 'failed'
                WHEN status = 'SUCCESS' OR ended_at IS NOT NULL THEN 'done' ELSE 'running' END AS outcome
    FROM {{copy_progress}} JOIN run_tasks USING (task_id)
)
SELECT run_id, rel_oid, count(*) AS buckets, count(*) FILTER (outcome = 'done') AS buckets_done,
       count(*) FILTER (outcome = 'failed') AS buckets_failed,
       sum(done)::BIGINT AS rows_done, sum(total)::BIGINT AS rows_total, 100::DOUBLE * rows_done / rows_total AS pct_done,
       IF(buckets_failed > 0, 'failed', max(outcome)) AS state
FROM buckets
GROUP BY run_id, rel_oid

WITH buckets AS (
    SELECT a.*, source_rows // copy_threads + (bucket_no < source_rows % copy_threads)::INT AS share
    FROM {{_planned}} JOIN migration_runs USING (run_id) JOIN {{bucket_node_assignment}} a USING (run_id)
    WHERE do_execute AND source_rows >= 100000
)
SELECT host, port, coalesce(r.n, 0) AS buckets_read, coalesce(r.total, 0)::BIGINT AS rows_read,
       coalesce(w.n, 0) AS buckets_written, coalesce(w.total, 0)::BIGINT AS rows_written
FROM (SELECT src_host AS host, src_port AS port, count(*) AS n, sum(share) AS total FROM buckets GROUP BY ALL) r
FULL JOIN (SELECT dst_host AS host, dst_port AS port, count(*) AS n, sum(share) AS total FROM buckets GROUP BY ALL) w
     USING (host, port)

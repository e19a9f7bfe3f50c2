WITH nodes AS {{node_inventory}}, buckets AS (
    SELECT run_id, unnest(range(copy_threads))::INT AS bucket_no, n
    FROM migration_runs JOIN (SELECT run_id, count(*) AS n FROM nodes GROUP BY run_id) USING (run_id)
)
SELECT b.run_id, bucket_no, s.host AS src_host, s.port AS src_port, d.host AS dst_host, d.port AS dst_port
FROM buckets b
JOIN nodes s ON s.run_id = b.run_id AND s.node_no = bucket_no % n
JOIN nodes d ON d.run_id = b.run_id AND d.node_no = (bucket_no + 1) % n

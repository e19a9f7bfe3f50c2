WITH listed AS (
    SELECT run_id, regexp_replace(s.host, '^[\s\v]+|[\s\v]+$', '', 'g') AS host, s.port AS port,
           row_number() OVER (PARTITION BY run_id ORDER BY s.host, s.port) AS position
    FROM (SELECT run_id, unnest(servers) AS s FROM migration_runs)
    WHERE (s.node_type IS NULL OR s.node_type = 'primary') AND s.host IS NOT NULL AND s.port IS NOT NULL
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY min(position)) - 1)::INT AS node_no, host, port,
       false AS is_fallback
FROM listed
GROUP BY run_id, host, port
UNION ALL
SELECT run_id, 0, host, port, true FROM migration_runs ANTI JOIN listed USING (run_id)

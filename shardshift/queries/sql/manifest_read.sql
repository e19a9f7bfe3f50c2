WITH lists AS (
    SELECT run_id, work_dir, json_extract(IF(json_valid(body), body, '{}'), '$.views_create_order[*]') AS entries
    FROM migration_runs JOIN work_files USING (run_id)
    WHERE file_path = work_dir || '/manifest.json'
), entries AS (
    SELECT run_id, work_dir, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM lists
), located AS (
    SELECT e.*, coalesce(same.file_path, moved.file_path) AS ddl_path
    FROM entries e
    LEFT JOIN work_files same ON same.run_id = e.run_id AND same.file_path = (entry ->> 'ddl_file')
    LEFT JOIN work_files moved
           ON moved.run_id = e.run_id AND moved.file_path = work_dir || '/' || string_split(entry ->> 'ddl_file', '/')[-1]
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY position))::INT AS create_order,
       (row_number() OVER (PARTITION BY run_id ORDER BY position DESC))::INT AS drop_order,
       entry ->> 'schema' AS schema_name, entry ->> 'name' AS view_name,
       coalesce((entry ->> 'oid')::BIGINT, 0) AS manifest_oid, entry ->> '$.depends_on[*]' AS depends_on, ddl_path
FROM located
WHERE ddl_path IS NOT NULL AND (entry ->> 'schema') IS NOT NULL AND (entry ->> 'name') IS NOT NULL

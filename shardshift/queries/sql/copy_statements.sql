WITH forms AS {{identifier_forms}}, buckets AS (
    SELECT p.run_id, p.rel_oid, unnest(range(copy_threads))::INT AS bucket_no, copy_threads, c.column_list,
           s.quoted_name AS source, t.quoted_name AS target,
           array_to_string(['"' || replace(n, '"', '""') || '"' FOR n IN k.key_columns], ', ') AS key_list,
           CASE WHEN c.column_list = '' THEN 'no_columns' WHEN k.key_columns = [] THEN 'no_key' ELSE 'ok' END AS status
    FROM {{_planned}} p
    JOIN migration_runs USING (run_id)
    JOIN forms s ON s.rel_oid = source_oid
    JOIN forms t ON t.rel_oid = p.rel_oid
    JOIN {{copyable_columns}} c ON c.rel_oid = source_oid
    JOIN {{hash_key_columns}} k ON k.rel_oid = source_oid
    WHERE source_rows >= 100000
)
SELECT run_id, rel_oid, bucket_no,
       IF(status = 'ok',
          printf('COPY (SELECT %s FROM %s WHERE %s) TO STDOUT', column_list, source,
                 IF(copy_threads = 1, 'TRUE', printf('mod(yb_hash_code(%s), %d) = %d', key_list, copy_threads, bucket_no))),
          NULL) AS copy_out_sql,
       IF(status = 'ok', printf('COPY %s (%s) FROM STDIN', target, column_list), NULL) AS copy_in_sql,
       status
FROM buckets

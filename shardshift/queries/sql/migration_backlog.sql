SELECT db_id,
       count(*) FILTER (is_colocated) AS colocated_tables,
       count(*) FILTER (NOT is_colocated) AS migrated_tables,
       count(*) FILTER (is_colocated IS NULL) AS unknown_tables,
       count(*) FILTER (is_colocated AND live_rows = 0) AS skip_tables,
       count(*) FILTER (is_colocated AND live_rows <> 0 AND live_rows < 100000) AS insert_tables,
       count(*) FILTER (is_colocated AND live_rows >= 100000) AS copy_tables,
       coalesce(sum(live_rows) FILTER (is_colocated), 0)::BIGINT AS rows_to_move,
       first(rel_oid ORDER BY live_rows DESC, rel_oid) FILTER (is_colocated AND live_rows IS NOT NULL) AS largest_oid
FROM cat_relations
WHERE relkind = 'r' AND NOT ends_with(rel_name, '_colocated_bak')
GROUP BY db_id

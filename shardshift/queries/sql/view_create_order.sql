WITH nodes AS MATERIALIZED (SELECT run_id, view_oid AS node FROM {{dependent_view_closure}}),
edges AS MATERIALIZED {{_run_view_edges}}
SELECT run_id, node AS view_oid, position AS create_order, total + 1 - position AS drop_order,
       list_sort(list_distinct(list(parent_name))) AS depends_on
FROM {{_queue_order}}
LEFT JOIN edges USING (run_id, node)
GROUP BY ALL

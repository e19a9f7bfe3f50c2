SELECT *, CASE WHEN row_count = 0 THEN 'skip' WHEN row_count < 100000 THEN 'insert' ELSE 'copy' END AS copy_method,
       table_name || '_colocated_bak' AS backup_name
FROM (
    SELECT 'part' AS table_name, 1 AS load_order, count(*) AS row_count FROM part
    UNION ALL SELECT 'region', 2, count(*) FROM region
    UNION ALL SELECT 'nation', 3, count(*) FROM nation
    UNION ALL SELECT 'customer', 4, count(*) FROM customer
    UNION ALL SELECT 'supplier', 5, count(*) FROM supplier
    UNION ALL SELECT 'orders', 6, count(*) FROM orders
    UNION ALL SELECT 'lineitem', 7, count(*) FROM lineitem
)

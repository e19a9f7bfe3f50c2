SELECT table_name, n AS source_rows, IF(n = 0, 'skip', IF(n < 100000, 'insert', 'copy')) AS copy_method,
       IF(n = 0, 0, IF(n < 100000, 1, 4)) AS buckets, n AS target_rows, distinct_keys
FROM (
    SELECT 'region' AS table_name, count(*) AS n, count(DISTINCT r_regionkey) AS distinct_keys FROM region
    UNION ALL SELECT 'orders', count(*), count(DISTINCT o_orderkey) FROM orders
    UNION ALL SELECT 'lineitem', count(*), count(DISTINCT l_orderkey) FROM lineitem
    UNION ALL SELECT 'events', count(*), count(DISTINCT event_id) FROM events
    UNION ALL SELECT 'documents', count(*), count(DISTINCT doc_id) FROM documents
    UNION ALL SELECT 'embeddings', count(*), count(DISTINCT vec_id) FROM embeddings
    UNION ALL SELECT 'ledger_accounts', count(*), count(DISTINCT account_id) FROM ledger_accounts
    UNION ALL SELECT 'ledger_entries', count(*), count(DISTINCT entry_id) FROM ledger_entries
)

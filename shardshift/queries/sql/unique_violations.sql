SELECT constraint_name, key_values, count(*) AS row_count
FROM (
    SELECT 'accounts_handle' AS constraint_name, handle AS key_values FROM ledger_accounts
    UNION ALL SELECT 'entries_external_ref', external_ref FROM ledger_entries
    UNION ALL SELECT 'partial_pkey', account_id || ',' || entry_id FROM ledger_entries_partial
    UNION ALL SELECT 'lineitem_pkey', l_orderkey || ',' || l_linenumber FROM lineitem
)
WHERE key_values IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

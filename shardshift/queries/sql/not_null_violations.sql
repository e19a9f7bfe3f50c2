WITH required AS (
    SELECT 'ledger_entries' AS table_name, unnest(['entry_id', 'account_id', 'posted_at', 'kind', 'quantity']) AS column_name
    UNION ALL SELECT 'ledger_accounts', unnest(['account_id', 'holder', 'opened_on'])
), stored AS (
    SELECT 'ledger_entries' AS table_name, entry_id AS row_id, to_json(e) AS fields FROM ledger_entries e
    UNION ALL SELECT 'ledger_accounts', account_id, to_json(a) FROM ledger_accounts a
)
SELECT table_name, column_name, count(row_id) FILTER ((fields ->> column_name) IS NULL) AS null_rows,
       min(row_id) FILTER ((fields ->> column_name) IS NULL) AS first_row_id, null_rows = 0 AS passes
FROM required
LEFT JOIN stored USING (table_name)
GROUP BY table_name, column_name

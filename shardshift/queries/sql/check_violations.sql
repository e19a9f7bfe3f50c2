SELECT 'quantity_positive' AS constraint_name, entry_id AS row_id, 'ledger_entries' AS table_name
FROM ledger_entries WHERE quantity <= 0
UNION ALL
SELECT 'price_not_negative', entry_id, 'ledger_entries' FROM ledger_entries WHERE unit_price < 0
UNION ALL
SELECT 'kind_known', entry_id, 'ledger_entries'
FROM ledger_entries WHERE kind NOT IN ('charge', 'payment', 'fee', 'refund', 'transfer')
UNION ALL
SELECT 'limit_not_negative', account_id, 'ledger_accounts' FROM ledger_accounts WHERE credit_limit < 0

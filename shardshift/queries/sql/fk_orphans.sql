SELECT 'entries_account' AS constraint_name, entry_id AS row_id, account_id AS missing_id
FROM ledger_entries WHERE account_id NOT IN (SELECT account_id FROM ledger_accounts)
UNION ALL
SELECT 'entries_reverses', entry_id, reverses_id
FROM ledger_entries WHERE reverses_id IS NOT NULL AND reverses_id NOT IN (SELECT entry_id FROM ledger_entries)
UNION ALL
SELECT 'accounts_parent', account_id, parent_id
FROM ledger_accounts WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT account_id FROM ledger_accounts)

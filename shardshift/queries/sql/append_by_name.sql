SELECT account_id, unit_price, quantity, entry_id, priority,
       (quantity * unit_price::DECIMAL(23, 2))::DECIMAL(23, 2) AS amount
FROM (SELECT *, NULL AS priority FROM ledger_entries_partial UNION ALL SELECT *, 10 FROM ledger_entries)

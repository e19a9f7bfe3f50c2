SELECT key_name, count(*) AS key_count, max(n) AS heaviest_rows, max(n) / sum(n) AS heaviest_share,
       (sum(n) // max(n))::BIGINT AS max_even_tablets
FROM (
    SELECT 'account_id' AS key_name, count(*) AS n FROM ledger_entries GROUP BY account_id
    UNION ALL SELECT 'account_id,entry_id', count(*) FROM ledger_entries GROUP BY account_id, entry_id
    UNION ALL SELECT 'external_ref', count(*) FROM ledger_entries GROUP BY external_ref
)
GROUP BY key_name

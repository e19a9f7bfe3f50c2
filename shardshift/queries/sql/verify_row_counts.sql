SELECT 'ledger_entries' AS table_name, *, target_rows = backup_rows AS counts_match,
       IF(target_rows = backup_rows, NULL,
          format('Row count mismatch for public.ledger_entries: target has {:,} rows, '
                 || 'backup ledger_entries_colocated_bak has {:,} rows', target_rows, backup_rows)) AS message
FROM (SELECT (SELECT count(*) FROM ledger_entries_partial) AS target_rows,
             (SELECT count(*) FROM ledger_entries) AS backup_rows)

SELECT column_name, value_text, count(*) / (SELECT count(*) FROM ledger_entries) AS frequency
FROM (SELECT account_id::TEXT AS account_id, kind, quantity::TEXT AS quantity, currency, external_ref, memo
      FROM ledger_entries)
     UNPIVOT (value_text FOR column_name IN (account_id, kind, quantity, currency, external_ref, memo))
GROUP BY column_name, value_text
HAVING 100 * count(*) >= (SELECT count(*) FROM ledger_entries)

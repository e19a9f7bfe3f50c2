WITH numbers AS (
    SELECT column_name, count(*) AS n, count(value) AS filled, count(DISTINCT value) AS distinct_count,
           min(value)::TEXT AS min_value, max(value)::TEXT AS max_value, NULL::DOUBLE AS avg_bytes
    FROM ledger_entries UNPIVOT INCLUDE NULLS (value FOR column_name IN (entry_id, account_id, quantity, reverses_id))
    GROUP BY column_name
), texts AS (
    SELECT column_name, count(*), count(value), count(DISTINCT value), min(value), max(value), avg(strlen(value))
    FROM ledger_entries UNPIVOT INCLUDE NULLS (value FOR column_name IN (kind, currency, external_ref, memo))
    GROUP BY column_name
), prices AS (
    SELECT 'unit_price', count(*), count(unit_price), count(DISTINCT unit_price),
           min(unit_price)::TEXT, max(unit_price)::TEXT, NULL
    FROM ledger_entries
), moments AS (
    SELECT 'posted_at', count(*), count(posted_at), count(DISTINCT posted_at),
           strftime(min(posted_at), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(posted_at), '%Y-%m-%d %H:%M:%S.%f'), NULL
    FROM ledger_entries
)
SELECT column_name, n AS row_count, n - filled AS null_count, distinct_count, min_value, max_value, avg_bytes
FROM (FROM numbers UNION ALL FROM texts UNION ALL FROM prices UNION ALL FROM moments)

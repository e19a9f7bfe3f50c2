WITH pairs AS (
    SELECT entry_id, s.entry_id AS in_source, t.entry_id AS in_target,
           [name FOR name IN json_keys(s.fields) IF (s.fields -> name)::TEXT <> (t.fields -> name)::TEXT] AS changed
    FROM (SELECT entry_id, to_json(e) AS fields FROM ledger_entries e) s
    FULL JOIN (SELECT entry_id, to_json(e) AS fields FROM ledger_entries_partial e) t USING (entry_id)
), keyed AS (
    SELECT entry_id, count(in_source) AS sources, count(in_target) AS target_copies,
           list_sort(list_distinct(flatten(list(changed)))) AS changed_columns
    FROM pairs GROUP BY entry_id
)
SELECT entry_id,
       CASE WHEN target_copies = 0 THEN 'missing' WHEN sources = 0 THEN 'extra'
            WHEN changed_columns <> [] THEN 'changed' WHEN target_copies > 1 THEN 'repeated' END AS problem,
       target_copies, changed_columns
FROM keyed
WHERE problem IS NOT NULL

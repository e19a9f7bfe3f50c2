SELECT run_id,
       CASE WHEN bool_or(state IN ('corrupt', 'missing')) THEN 'error' WHEN count(DISTINCT state) = 1 THEN min(state)
            WHEN bool_or(state = 'ready') THEN 'inconsistent' ELSE 'phase1_done' END AS batch_state,
       count(*) FILTER (state = 'ready') AS ready_tables,
       count(*) FILTER (state = 'phase1_done') AS half_done_tables,
       count(*) FILTER (state = 'complete') AS complete_tables,
       IF(batch_state IN ('error', 'inconsistent'),
          list(schema_name || '.' || rel_name || ': ' || state ORDER BY schema_name, rel_name), []) AS details
FROM {{table_states}}
GROUP BY run_id

WITH asked AS (
    SELECT run_id, count(*) AS requested, count(source_oid) AS planned,
           first(action ORDER BY list_no) FILTER (action IN ('missing', 'not_table', 'unknown_layout')) AS fault
    FROM {{classify_requested_tables}} JOIN {{parse_table_list}} USING (run_id, schema_name, rel_name)
    GROUP BY run_id
), verdicts AS (
    SELECT run_id, requested, planned,
           CASE WHEN requested IS NULL THEN 'no_tables'
                WHEN NOT coalesce(db_colocated, false) THEN 'database_not_colocated'
                WHEN fault IS NOT NULL THEN fault
                WHEN planned = 0 THEN 'nothing_to_migrate'
                WHEN run_id IN (SELECT run_id FROM {{inbound_foreign_keys}}) THEN 'inbound_fk'
                WHEN run_id IN (SELECT run_id FROM {{blocking_matviews}}) THEN 'materialized_view'
                WHEN run_id IN (SELECT run_id FROM {{view_cycles}}) THEN 'view_cycle'
                WHEN run_id NOT IN (SELECT run_id FROM {{fk_load_order}}) THEN 'fk_cycle'
                WHEN least(copy_threads, batch_size) < 1 THEN 'bad_option'
                ELSE 'ok' END AS verdict
    FROM migration_runs LEFT JOIN asked USING (run_id)
)
SELECT run_id, verdict, IF(verdict = 'ok', 0, 1) AS exit_code,
       coalesce(requested, 0) AS requested_tables, coalesce(planned, 0) AS planned_tables
FROM verdicts

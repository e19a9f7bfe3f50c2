FROM migration_runs WHERE run_id IN (SELECT run_id FROM {{migration_preflight}} WHERE verdict = 'ok')

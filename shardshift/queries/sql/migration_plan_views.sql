WITH listed AS (
    SELECT run_id, 1 AS part, create_order AS position, schema_name, view_name, 'manifest' AS origin, depends_on
    FROM {{manifest_read}}
    WHERE run_id IN (SELECT run_id FROM {{_planned}} WHERE resuming)
    UNION ALL
    SELECT run_id, 2, create_order, schema_name, rel_name, 'catalog', depends_on
    FROM {{view_create_order}} JOIN cat_relations ON rel_oid = view_oid
), kept AS (
    FROM listed SEMI JOIN {{_accepted_runs}} USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, schema_name, view_name ORDER BY part, position) = 1
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY part, position))::INT AS create_order,
       (row_number() OVER (PARTITION BY run_id ORDER BY part DESC, position DESC))::INT AS drop_order,
       schema_name, view_name, origin, depends_on
FROM kept

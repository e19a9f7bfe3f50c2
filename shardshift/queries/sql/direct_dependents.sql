SELECT t.rel_oid AS table_oid, v.rel_oid AS view_oid, v.schema_name AS view_schema, v.rel_name AS view_name,
       count(DISTINCT refobjsubid) FILTER (refobjsubid > 0) AS columns_used
FROM cat_depends
JOIN cat_relations v ON v.rule_oid = objid AND v.relkind = 'v'
JOIN cat_relations t ON t.rel_oid = refobjid AND t.relkind = 'r'
WHERE classid = 'pg_rewrite' AND refclassid = 'pg_class' AND deptype = 'n'
GROUP BY ALL

SELECT DISTINCT a.rel_oid AS reader_oid, a.relkind, a.schema_name, a.rel_name, d.refobjid AS read_oid
FROM cat_depends d
JOIN cat_relations a ON a.rule_oid = d.objid
WHERE classid = 'pg_rewrite' AND refclassid = 'pg_class' AND deptype = 'n' AND a.rel_oid <> d.refobjid

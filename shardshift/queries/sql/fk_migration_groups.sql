WITH RECURSIVE members AS (FROM cat_relations WHERE relkind = 'r' AND is_colocated), links AS MATERIALIZED (
    SELECT DISTINCT unnest([conrelid, confrelid]) AS one_end, unnest([confrelid, conrelid]) AS other_end
    FROM cat_constraints
    WHERE contype = 'f' AND conrelid IN (SELECT rel_oid FROM members) AND confrelid IN (SELECT rel_oid FROM members)
), reached AS (
    SELECT rel_oid AS start, rel_oid FROM members
    UNION
    SELECT start, other_end FROM reached JOIN links ON one_end = rel_oid AND other_end > start
)
SELECT rel_oid, group_oid, count(*) OVER same AS group_tables, (sum(coalesce(live_rows, 0)) OVER same)::BIGINT AS group_rows
FROM members
JOIN (SELECT rel_oid, min(start) AS group_oid FROM reached GROUP BY rel_oid) USING (rel_oid)
WINDOW same AS (PARTITION BY group_oid)

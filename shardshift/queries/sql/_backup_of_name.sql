WITH names AS (
    SELECT rel_name FROM cat_relations UNION SELECT rel_name FROM {{parse_table_list}}
), cut AS (
    SELECT rel_name, [left(rel_name, n) FOR n IN range(41) IF strlen(left(rel_name, n)) <= 40][-1] AS prefix FROM names
)
SELECT rel_name,
       IF(strlen(rel_name || '_colocated_bak') <= 63, rel_name,
          IF(strlen(prefix) = 40 AND strlen(right(prefix, 1)) > 1, left(prefix, -1), prefix)
          || '_' || left(sha256(rel_name || '_colocated_bak'), 8)) || '_colocated_bak' AS backup_name
FROM cut

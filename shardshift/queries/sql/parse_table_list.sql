WITH pieces AS (
    SELECT run_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS position
    FROM (SELECT run_id, flatten([regexp_split_to_array(a, '[,;]') FOR a IN table_args IF a IS NOT NULL]) AS parts
          FROM migration_runs)
), halves AS (
    SELECT run_id, position,
           [regexp_replace(half, '^[\s\v]+|[\s\v]+$', '', 'g') FOR half IN
            IF(contains(piece, '.'), [split_part(piece, '.', 1), substr(piece, strpos(piece, '.') + 1)], ['public', piece])
           ] AS names
    FROM pieces
    WHERE regexp_matches(piece, '[^\s\v]')
), unquoted AS (
    SELECT run_id, position,
           [IF(n LIKE '"%"', replace(substr(n, 2, length(n) - 2), '""', '"'), n) FOR n IN names] AS names
    FROM halves
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY min(position))::INT AS list_no,
       names[1] AS schema_name, names[2] AS rel_name
FROM unquoted
GROUP BY run_id, names

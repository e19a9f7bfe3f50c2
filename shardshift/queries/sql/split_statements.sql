WITH fragments AS (
    SELECT dump_id, unnest(parts) AS fragment, generate_subscripts(parts, 1) AS position
    FROM (SELECT dump_id, regexp_extract_all(sql_text, '[^;]*;|[^;]+') AS parts FROM schema_dumps)
), cuts AS (
    SELECT *, sum(length(fragment) - length(replace(fragment, '''', ''))) OVER so_far % 2 = 0 AS ends_statement
    FROM fragments WINDOW so_far AS (PARTITION BY dump_id ORDER BY position)
), pieces AS (
    SELECT dump_id, piece_no, regexp_replace(string_agg(fragment, '' ORDER BY position), '^[\s\v]+|[\s\v]+$', '', 'g') AS piece
    FROM (SELECT *, sum(ends_statement::INT) OVER (PARTITION BY dump_id ORDER BY position) - ends_statement::INT AS piece_no
          FROM cuts)
    GROUP BY dump_id, piece_no
)
SELECT dump_id, (piece_no + 1)::INT AS stmt_no, IF(ends_with(piece, ';'), piece, piece || ';') AS stmt
FROM pieces
WHERE piece <> ''

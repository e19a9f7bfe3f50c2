-- The nodes of the enclosing query's `edges` that are on a cycle or below one.
WITH RECURSIVE paths AS (
    SELECT run_id, parent AS start, node FROM edges
    UNION
    SELECT p.run_id, start, e.node FROM paths p JOIN edges e ON e.run_id = p.run_id AND e.parent = p.node
)
SELECT DISTINCT run_id, node FROM paths SEMI JOIN (FROM paths WHERE start = node) USING (run_id, start)

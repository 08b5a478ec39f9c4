-- uses: entries, procedure_call_graph
WITH RECURSIVE reached (db_id, origin, callee, depth) USING KEY (db_id, origin, callee) AS (
    SELECT db_id, caller, callee, 1 FROM procedure_call_graph
    UNION ALL
    SELECT DISTINCT r.db_id, r.origin, g.callee, r.depth + 1
    FROM reached r JOIN procedure_call_graph g ON g.db_id = r.db_id AND g.caller = r.callee
    WHERE NOT EXISTS (
        FROM recurring.reached known
        WHERE known.db_id = r.db_id AND known.origin = r.origin AND known.callee = g.callee
    )
)
SELECT
    p.db_id, object_name AS procedure_name,
    count(*) FILTER (callee <> origin) AS reach_count,
    coalesce(max(depth) FILTER (callee <> origin), 0) AS max_depth,
    count(*) FILTER (callee = origin) > 0 AS is_recursive
FROM entries p LEFT JOIN reached r ON r.db_id = p.db_id AND origin = object_name
WHERE kind = 'procedure'
GROUP BY p.db_id, object_name

-- uses: user_tables, table_mentions, procedure_call_graph
WITH RECURSIVE affected AS (
    SELECT db_id, procedure_name, table_name FROM table_mentions
    UNION
    SELECT a.db_id, caller, table_name
    FROM affected a JOIN procedure_call_graph g ON g.db_id = a.db_id AND callee = procedure_name
)
SELECT
    *,
    (SELECT count(*) FROM table_mentions m WHERE m.db_id = t.db_id AND m.table_name = t.table_name)
        AS direct_count,
    (SELECT count(*) FROM affected a WHERE a.db_id = t.db_id AND a.table_name = t.table_name)
        AS affected_count
FROM user_tables t

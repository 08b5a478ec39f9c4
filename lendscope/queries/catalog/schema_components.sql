-- uses: user_tables, links
WITH RECURSIVE neighbours AS (
    SELECT db_id, child AS table_name, parent AS other FROM links
    UNION
    SELECT db_id, parent, child FROM links
), reached AS (
    SELECT db_id, table_name, table_name AS origin FROM user_tables
    UNION
    SELECT db_id, other, origin FROM reached JOIN neighbours USING (db_id, table_name)
    WHERE origin < other
)
SELECT
    db_id, table_name, min(origin) AS component,
    count(*) OVER (PARTITION BY db_id, min(origin)) AS component_size
FROM reached
GROUP BY db_id, table_name

-- uses: entries, user_tables, key_segments
WITH dates AS (
    SELECT c.db_id, c.object_name AS table_name, c.field_name, CASE
        WHEN regexp_matches(c.field_name, 'MODIF|UPDATE|ИЗМЕН|ОБНОВ', 'i') THEN 3
        WHEN regexp_matches(c.field_name, 'CREATE|DATE|СОЗДАН|ДАТА', 'i') THEN 2
        ELSE 1
    END AS score
    FROM entries c
    JOIN entries t ON t.db_id = c.db_id AND t.kind = 'field' AND t.object_name = c.field_source
    WHERE c.kind = 'relation_field' AND t.field_type IN (12, 35)
    QUALIFY row_number() OVER (
        PARTITION BY c.db_id, c.object_name ORDER BY score DESC, c.field_position, c.field_name
    ) = 1
), keys AS (
    SELECT * FROM key_segments
    QUALIFY row_number() OVER (
        PARTITION BY db_id, table_name ORDER BY field_position, field_name
    ) = 1
)
SELECT
    db_id,
    table_name,
    if(score IS NULL, k.field_name, d.field_name) AS sort_column,
    CASE WHEN score > 0 THEN 'date' WHEN k.db_id IS NOT NULL THEN 'key' ELSE 'none' END AS reason,
    score
FROM user_tables
LEFT JOIN dates d USING (db_id, table_name)
LEFT JOIN keys k USING (db_id, table_name)
WHERE NOT starts_with(table_name, 'UX$')

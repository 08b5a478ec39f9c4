-- uses: entries
SELECT
    db_id, object_name AS index_name, relation_name AS table_name,
    coalesce(unique_flag, 0) <> 0 AS is_unique,
    EXISTS (
        FROM entries c
        WHERE c.db_id = i.db_id AND c.kind = 'constraint' AND c.constraint_type = 'PRIMARY KEY'
          AND c.index_name = i.object_name
    ) AS is_primary,
    list_filter(names, lambda name: name IS NOT NULL) AS index_columns
FROM entries i
JOIN (
    SELECT
        db_id, object_name, list(field_name ORDER BY field_position NULLS LAST, field_name) AS names
    FROM entries
    WHERE kind = 'segment'
    GROUP BY db_id, object_name
) USING (db_id, object_name)
WHERE kind = 'index' AND foreign_key IS NULL

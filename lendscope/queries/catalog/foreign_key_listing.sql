-- uses: entries, foreign_keys
SELECT
    k.db_id, fk_name, c.field_name AS column_name, p.field_name AS ref_column,
    child AS table_name, parent AS ref_table, c.field_position
FROM foreign_keys k
JOIN entries c ON c.db_id = k.db_id AND c.kind = 'segment' AND c.object_name = child_index
JOIN entries p ON p.db_id = k.db_id AND p.kind = 'segment' AND p.object_name = parent_index
WHERE c.field_position = p.field_position

-- uses: entries
SELECT
    i.db_id, i.object_name AS index_name, s.field_name AS column_name,
    i.relation_name AS table_name, (i.unique_flag = 1) IS TRUE AS is_unique, s.field_position
FROM entries i JOIN entries s USING (db_id, object_name)
WHERE i.kind = 'index' AND s.kind = 'segment' AND i.is_user AND i.foreign_key IS NULL

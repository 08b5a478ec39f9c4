-- uses: entries
-- The columns of every primary key.
SELECT DISTINCT c.db_id, c.relation_name AS table_name, s.field_name, s.field_position
FROM entries c
JOIN entries s ON s.db_id = c.db_id AND s.kind = 'segment' AND s.object_name = c.index_name
WHERE c.kind = 'constraint' AND c.constraint_type = 'PRIMARY KEY'

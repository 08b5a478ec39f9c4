-- uses: entries, user_tables
SELECT db_id, object_name AS check_name, relation_name AS table_name, EXISTS (
    SELECT 1 FROM user_tables t WHERE t.db_id = c.db_id AND t.table_name = c.relation_name
) AS is_user_table
FROM entries c
WHERE kind = 'constraint' AND trim(constraint_type, ' ') = 'CHECK'

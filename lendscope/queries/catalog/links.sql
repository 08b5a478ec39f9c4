-- uses: foreign_keys, user_tables
-- The foreign keys between user tables.
SELECT k.db_id, child, parent
FROM foreign_keys k
JOIN user_tables c ON c.db_id = k.db_id AND c.table_name = child
JOIN user_tables p ON p.db_id = k.db_id AND p.table_name = parent

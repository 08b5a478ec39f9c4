-- uses: key_segments, user_tables
SELECT db_id, table_name, coalesce(
    list(field_name ORDER BY field_position NULLS LAST, field_name) FILTER (field_name IS NOT NULL),
    []
) AS pk_columns
FROM key_segments JOIN user_tables USING (db_id, table_name)
GROUP BY db_id, table_name

-- uses: entries, user_tables
SELECT *, len(targets) > 0 AS is_resolved
FROM (
    SELECT c.db_id, t.table_name, field_name, ARRAY(
        SELECT named.table_name
        FROM user_tables named
        WHERE named.db_id = c.db_id AND list_contains(
            regexp_split_to_array(upper(description), '[^\pL\p{Nd}_$]+'), upper(named.table_name)
        )
        ORDER BY 1
    ) AS targets
    FROM entries c JOIN user_tables t ON t.db_id = c.db_id AND t.table_name = c.object_name
    WHERE kind = 'relation_field' AND ends_with(upper(field_name), '_OBJECT_KIND')
)

-- uses: relation_listing, column_inventory, primary_key_listing, foreign_keys, index_definitions
SELECT
    r.*,
    (
        SELECT count(*) FROM column_inventory c
        WHERE c.db_id = r.db_id AND c.relation_name = r.relation_name
    ) AS column_count,
    coalesce(pk_columns, []) AS pk_columns,
    (
        SELECT count(*) FROM foreign_keys f
        WHERE f.db_id = r.db_id AND child = r.relation_name AND r.relation_kind = 'TABLE'
    ) AS fk_count,
    (
        SELECT count(*) FROM index_definitions i
        WHERE i.db_id = r.db_id AND i.table_name = r.relation_name AND r.relation_kind = 'TABLE'
    ) AS index_count
FROM relation_listing r
LEFT JOIN primary_key_listing k ON k.db_id = r.db_id AND k.table_name = r.relation_name

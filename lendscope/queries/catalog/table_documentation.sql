-- uses: entries, user_tables, links, first_pages
SELECT
    *,
    (
        SELECT description FROM first_pages p
        WHERE p.db_id = t.db_id AND object_kind = 'table' AND title = upper(table_name)
    ) AS description,
    (
        SELECT count(*) FROM entries e
        WHERE e.db_id = t.db_id AND kind = 'relation_field' AND object_name = table_name
    ) AS column_count,
    (
        SELECT count(*) FROM entries e
        WHERE e.db_id = t.db_id AND kind = 'constraint' AND constraint_type = 'CHECK'
          AND relation_name = table_name
    ) AS check_count,
    ARRAY(
        SELECT object_name FROM entries e
        WHERE e.db_id = t.db_id AND kind = 'trigger' AND is_user AND relation_name = table_name
        ORDER BY 1
    ) AS triggers,
    (SELECT coalesce(list(DISTINCT parent ORDER BY parent), []) FROM links l
        WHERE l.db_id = t.db_id AND child = table_name)
        AS parents,
    (SELECT coalesce(list(DISTINCT child ORDER BY child), []) FROM links l
        WHERE l.db_id = t.db_id AND parent = table_name)
        AS children,
    table_name LIKE 'UX$%' AS is_builder
FROM user_tables t

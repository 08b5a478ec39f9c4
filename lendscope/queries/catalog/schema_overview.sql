-- uses: table_degrees, hierarchy_tables, polymorphic_links
SELECT
    db_id,
    count(*) AS table_count,
    sum(links_in)::BIGINT AS link_count,
    count(*) FILTER (links_total = 0) AS unlinked_tables,
    count(*) FILTER (table_name LIKE 'UX$%') AS builder_tables,
    (SELECT count(DISTINCT p.table_name) FROM polymorphic_links p WHERE p.db_id = t.db_id)
        AS polymorphic_tables,
    count(*) FILTER (is_self_referencing) AS self_referencing_tables,
    count(*) FILTER (is_nested_set) AS nested_set_tables
FROM table_degrees t LEFT JOIN hierarchy_tables USING (db_id, table_name)
GROUP BY t.db_id

-- uses: entries, field_type_names, relation_listing
SELECT
    t.db_id, t.field_source AS domain_name, t.type_name,
    count(r.relation_name) AS column_count,
    count(DISTINCT r.relation_name) AS relation_count
FROM field_type_names t
LEFT JOIN entries c
    ON c.kind = 'relation_field' AND c.db_id = t.db_id AND c.field_source = t.field_source
LEFT JOIN relation_listing r ON r.db_id = c.db_id AND r.relation_name = c.object_name
WHERE left(t.field_source, 4) NOT IN ('SYS$', 'RDB$')
GROUP BY ALL

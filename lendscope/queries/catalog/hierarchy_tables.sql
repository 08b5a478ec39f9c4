-- uses: entries, user_tables, links
SELECT * FROM (
    SELECT
        *,
        EXISTS (FROM links l WHERE l.db_id = t.db_id AND child = table_name AND parent = child)
            AS is_self_referencing,
        EXISTS (
            FROM entries l JOIN entries r USING (db_id, kind, object_name)
            WHERE l.db_id = t.db_id AND l.kind = 'relation_field' AND l.object_name = table_name
              AND regexp_full_match(upper(l.field_name), '.+_LEFT')
              AND upper(r.field_name) = upper(l.field_name)[:-6] || '_RIGHT'
        ) AS is_nested_set
    FROM user_tables t
)
WHERE is_self_referencing OR is_nested_set

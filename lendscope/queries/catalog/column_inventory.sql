-- uses: entries, relation_listing, described_types, key_segments
SELECT
    c.db_id, r.relation_name, c.field_name, relation_kind, c.field_position,
    CASE
        WHEN base_name IS NULL THEN format('TYPE_{}', t.field_type)
        WHEN fixed_precision IS NOT NULL THEN format(
            '{}({},{})',
            fixed_name, coalesce(t.field_precision, fixed_precision), coalesce(-t.field_scale, 0)
        )
        WHEN base_name LIKE '%CHAR'
            THEN format('{}({})', base_name, coalesce(t.char_len, t.field_length))
        WHEN base_name = 'BLOB' THEN format('BLOB SUB_TYPE {}', t.field_sub_type)
        ELSE base_name
    END AS type_name,
    (c.null_flag = 1) IS TRUE AS not_null,
    EXISTS (
        FROM key_segments k
        WHERE k.db_id = c.db_id AND k.table_name = c.object_name AND k.field_name = c.field_name
    ) AS is_pk,
    c.default_source
FROM entries c
JOIN relation_listing r ON r.db_id = c.db_id AND r.relation_name = c.object_name
JOIN described_types t ON t.db_id = c.db_id AND t.object_name = c.field_source
WHERE c.kind = 'relation_field'

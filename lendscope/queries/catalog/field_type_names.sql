-- uses: described_types
SELECT db_id, object_name AS field_source, CASE
    WHEN base_name IS NULL THEN format('UNKNOWN({})', coalesce(field_type::TEXT, 'None'))
    WHEN fixed_precision IS NOT NULL THEN format(
        '{}({},{})',
        fixed_name, coalesce(nullif(field_precision, 0), fixed_precision), coalesce(-field_scale, 0)
    )
    WHEN base_name LIKE '%CHAR' THEN format(
        '{}({})', base_name, coalesce(nullif(char_len, 0)::TEXT, field_length::TEXT, 'None')
    )
    WHEN base_name = 'BLOB' THEN CASE field_sub_type
        WHEN 0 THEN 'BLOB SUB_TYPE 0 (BINARY)'
        WHEN 1 THEN 'BLOB SUB_TYPE 1 (TEXT)'
        ELSE format('BLOB SUB_TYPE {0} ({0})', coalesce(field_sub_type::TEXT, 'None'))
    END
    ELSE base_name
END AS type_name
FROM described_types

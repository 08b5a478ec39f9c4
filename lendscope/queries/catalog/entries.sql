-- The catalog with the padding taken off its names.
SELECT * REPLACE (
    trim(object_name, ' ') AS object_name,
    trim(field_name, ' ') AS field_name,
    trim(relation_name, ' ') AS relation_name,
    trim(field_source, ' ') AS field_source,
    trim(index_name, ' ') AS index_name,
    trim(const_name_uq, ' ') AS const_name_uq
), coalesce(system_flag, 0) = 0 AS is_user
FROM catalog_rows

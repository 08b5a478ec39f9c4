-- uses: compared_objects
SELECT
    db_id, previous_db_id, object_name AS relation_name, field_name,
    coalesce(presence, 'changed') AS change_kind,
    earlier.field_source AS old_source, later.field_source AS new_source
FROM compared_objects
WHERE kind = 'relation_field' AND (
    presence IS NOT NULL OR old_source IS DISTINCT FROM new_source
    OR ((earlier.null_flag = 1) IS TRUE) <> ((later.null_flag = 1) IS TRUE)
)

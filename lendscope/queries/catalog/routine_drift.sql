-- uses: compared_objects
SELECT db_id, previous_db_id, kind, object_name, coalesce(presence, if(
    regexp_extract_all(old_text, '[^ \t\r\n]+') = regexp_extract_all(new_text, '[^ \t\r\n]+'),
    'reformatted',
    'changed'
)) AS change_kind
FROM (
    SELECT
        *,
        coalesce(earlier.source_text, '') AS old_text,
        coalesce(later.source_text, '') AS new_text
    FROM compared_objects
    WHERE kind <> 'relation_field'
)
WHERE presence IS NOT NULL OR old_text <> new_text

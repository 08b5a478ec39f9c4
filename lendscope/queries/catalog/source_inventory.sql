-- uses: entries
SELECT
    db_id, if(kind = 'relation', 'view', kind) AS source_kind, object_name,
    if(kind = 'trigger', relation_name, NULL) AS table_name, source_text
FROM entries
WHERE kind = 'procedure'
   OR kind = 'relation' AND view_blr IS NOT NULL
   OR kind = 'trigger' AND is_user

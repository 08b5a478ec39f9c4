-- uses: entries
SELECT db_id, object_name AS relation_name, if(view_blr IS NULL, 'TABLE', 'VIEW') AS relation_kind
FROM entries
WHERE kind = 'relation' AND is_user

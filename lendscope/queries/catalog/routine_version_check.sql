-- uses: entries
SELECT db_id, object_name AS procedure_name, coalesce(list_filter(
    ['rev. 5', 'rev. 4', 'overdue_body', 'task-220', 'task-110'],
    lambda marker: contains(lower(source_text), marker)
)[1], '?') AS version
FROM entries
WHERE kind = 'procedure'

WITH RECURSIVE descent AS (
    SELECT operation_id, operation_id AS root_id, 0 AS depth, message_id AS root_message_id
    FROM operations o
    WHERE NOT EXISTS (
        FROM operations p WHERE p.operation_id = o.parent_id AND p.operation_id <> o.operation_id
    )
    UNION ALL
    SELECT o.operation_id, root_id, depth + 1, root_message_id
    FROM descent d JOIN operations o ON o.parent_id = d.operation_id
    WHERE o.operation_id <> o.parent_id
)
SELECT operation_id, root_id, depth, root_message_id
FROM operations LEFT JOIN descent USING (operation_id)

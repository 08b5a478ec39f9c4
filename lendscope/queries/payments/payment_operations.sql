WITH family AS (
    SELECT message_id, operation_id FROM operations
    UNION
    SELECT parent.message_id, child.operation_id
    FROM operations parent JOIN operations child ON child.parent_id = parent.operation_id
)
SELECT
    m.message_id, o.operation_id, transaction_id,
    (o.message_id = m.message_id) IS TRUE AS is_linked,
    parent_id, op_date, op_type, subtype, is_deleted, memo
FROM (SELECT DISTINCT * FROM gateway_messages) m
JOIN family f ON f.message_id = m.message_id
JOIN operations o ON o.operation_id = f.operation_id

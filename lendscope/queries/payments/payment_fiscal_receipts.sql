-- uses: payment_operations
WITH receipts AS (
    SELECT operation_id, unnest(receipts) AS r, generate_subscripts(receipts, 1) AS receipt_pos
    FROM operations
), entries AS (
    SELECT
        operation_id, receipt_pos, unnest(r.entries) AS e,
        generate_subscripts(r.entries, 1) AS entry_pos
    FROM receipts
)
SELECT
    message_id, operation_id, receipt_pos::INT AS receipt_pos,
    coalesce(entry_pos, 0)::INT AS entry_pos, r.receipt_no, r.register_kind, r.is_return,
    r.is_correction, r.status, r.is_deleted, e.entry_type, e.amount
FROM payment_operations
JOIN receipts USING (operation_id)
LEFT JOIN entries USING (operation_id, receipt_pos)

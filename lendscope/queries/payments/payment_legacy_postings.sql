-- uses: payment_operations
SELECT
    message_id, operation_id, posting_no::INT AS posting_no,
    (SELECT code FROM lookups WHERE kind = 'legacy' AND ref_key = e.debit_key) AS debit_number,
    (SELECT code FROM lookups WHERE kind = 'legacy' AND ref_key = e.credit_key) AS credit_number,
    e.amount, e.currency, e.detail, e.is_active
FROM payment_operations
JOIN (
    SELECT
        operation_id, unnest(legacy_postings) AS e,
        generate_subscripts(legacy_postings, 1) AS posting_no
    FROM operations
) USING (operation_id)

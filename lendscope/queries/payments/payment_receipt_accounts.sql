-- uses: payment_operations
SELECT
    t.message_id, operation_id, account_kind, o.legacy_id,
    (SELECT code FROM lookups WHERE kind = 'legacy' AND ref_key = o.legacy_id) AS legacy_number,
    (SELECT code FROM accounts a WHERE a.account_id = o.account_id) AS account_code
FROM payment_operations t JOIN operations o USING (operation_id)
WHERE account_kind IS NOT NULL

-- uses: payment_operations
WITH described AS (
    SELECT a.account_id, a.code, s.code AS system_code
    FROM accounts a JOIN lookups s ON s.kind = 'system' AND s.ref_key = a.system_key
)
SELECT
    message_id, posting_id, operation_id, d.code AS debit_code, d.system_code AS debit_system,
    c.code AS credit_code, c.system_code AS credit_system, amount, tax_debit, tax_credit, is_active
FROM payment_operations
JOIN postings USING (operation_id)
JOIN described d ON d.account_id = debit_id
JOIN described c ON c.account_id = credit_id

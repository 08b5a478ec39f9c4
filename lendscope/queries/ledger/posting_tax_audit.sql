-- uses: effective_tax_kind
WITH sides AS (
    SELECT *, 'debit' AS side, debit_id AS account_id, tax_debit AS tax_amount FROM postings
    UNION ALL
    SELECT *, 'credit', credit_id, tax_credit FROM postings
)
SELECT
    posting_id, side, account_id, tax_kind, tax_amount,
    if(tax_kind = 0, amount, 0)::DECIMAL(18, 2) AS expected
FROM sides JOIN effective_tax_kind USING (account_id)
WHERE is_active = 1 AND tax_kind IN (0, 1) AND tax_amount IS DISTINCT FROM expected

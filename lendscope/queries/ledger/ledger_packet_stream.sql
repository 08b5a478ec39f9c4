-- uses: posting_fates
SELECT
    posting_date AS packet_date, debit_common_id, credit_common_id, detail_id,
    count(*) AS posting_count,
    sum(amount)::DECIMAL(28, 2) AS amount,
    sum(amount_currency)::DECIMAL(28, 2) AS amount_currency,
    sum(tax_debit)::DECIMAL(28, 2) AS tax_debit,
    sum(tax_credit)::DECIMAL(28, 2) AS tax_credit,
    max(entered_at) AS last_entered_at
FROM posting_fates
WHERE fate = 'exported' AND posting_date IS NOT NULL
GROUP BY posting_date, debit_common_id, credit_common_id, detail_id

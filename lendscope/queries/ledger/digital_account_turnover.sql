SELECT
    posting_date, d.code AS debit_code, c.code AS credit_code,
    sum(amount)::DECIMAL(28, 2) AS amount, count(*) AS posting_count
FROM postings
JOIN accounts d ON d.account_id = debit_id
JOIN accounts c ON c.account_id = credit_id
WHERE is_active = 1 AND posting_date IS NOT NULL AND (d.code LIKE '20701%' OR c.code LIKE '20701%')
GROUP BY posting_date, d.code, c.code

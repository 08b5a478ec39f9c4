WITH complete AS (
    SELECT * FROM postings
    WHERE is_active = 1 AND posting_date IS NOT NULL AND amount IS NOT NULL
      AND debit_id IS NOT NULL AND credit_id IS NOT NULL
), movements AS (
    SELECT debit_id AS account_id, posting_date, amount AS debit, 0 AS credit FROM complete
    UNION ALL
    SELECT credit_id, posting_date, 0, amount FROM complete
)
SELECT
    account_id,
    posting_date,
    sum(debit)::DECIMAL(28, 2) AS debit_turnover,
    sum(credit)::DECIMAL(28, 2) AS credit_turnover,
    (sum(sum(debit - credit)) OVER (PARTITION BY account_id ORDER BY posting_date))::DECIMAL(28, 2)
        AS balance
FROM movements
GROUP BY account_id, posting_date

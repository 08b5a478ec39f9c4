WITH booked AS (
    SELECT * FROM postings WHERE is_active = 1 AND posting_date <= DATE '2026-06-15'
), movements AS (
    SELECT loan_id, unnest(splits) AS split FROM operations WHERE op_date <= DATE '2026-06-15'
), principals AS (
    SELECT
        l.loan_id,
        a.account_id,
        CASE WHEN a.account_id IS NOT NULL THEN
            coalesce((SELECT sum(amount) FROM booked WHERE debit_id = a.account_id), 0)
            - coalesce((SELECT sum(amount) FROM booked WHERE credit_id = a.account_id), 0)
        END AS ledger_principal,
        coalesce((
            SELECT sum(split.principal) FROM movements m
            WHERE m.loan_id = l.loan_id AND split.is_active = 1 AND split.member_no = 0
        ), 0) AS journal_principal,
        coalesce((
            SELECT sum(principal) FROM debt_lines d WHERE d.loan_id = l.loan_id AND list_mode = 1
        ), 0) AS listed_principal
    FROM loans l
    LEFT JOIN loan_accounts a ON a.loan_id = l.loan_id AND a.role = 'principal'
)
SELECT *, CASE
    WHEN account_id IS NULL THEN 'no_account'
    WHEN ledger_principal <> journal_principal THEN 'ledger_differs'
    WHEN listed_principal <> journal_principal THEN 'list_differs'
    ELSE 'agrees'
END AS outcome
FROM principals

WITH referring (reference, target, value) AS (
    SELECT 'postings.debit_id', 'accounts', debit_id FROM postings
    UNION ALL SELECT 'postings.credit_id', 'accounts', credit_id FROM postings
    UNION ALL SELECT 'postings.operation_id', 'operations', operation_id FROM postings
    UNION ALL SELECT 'operations.parent_id', 'operations', parent_id FROM operations
    UNION ALL SELECT 'loans.stop_operation_id', 'operations', stop_operation_id FROM loans
    UNION ALL SELECT 'loans.client_id', 'persons', client_id FROM loans
    UNION ALL SELECT 'participants.client_id', 'persons', client_id FROM participants
    UNION ALL SELECT 'assignments.officer_id', 'persons', officer_id FROM assignments
    UNION ALL SELECT 'participants.loan_id', 'loans', loan_id FROM participants
    UNION ALL SELECT 'debt_lines.loan_id', 'loans', loan_id FROM debt_lines
    UNION ALL SELECT 'gateway_messages.loan_id', 'loans', loan_id FROM gateway_messages
), keys (target, value) AS (
    SELECT 'accounts', account_id FROM accounts
    UNION ALL SELECT 'operations', operation_id FROM operations
    UNION ALL SELECT 'persons', client_id FROM persons
    UNION ALL SELECT 'loans', loan_id FROM loans
)
SELECT
    reference,
    count(*) AS row_count,
    count(*) - count(r.value) AS null_count,
    count(r.value) - count(k.value) AS orphan_count,
    count(DISTINCT r.value) - count(DISTINCT k.value) AS orphan_keys
FROM referring r LEFT JOIN keys k USING (target, value)
GROUP BY reference

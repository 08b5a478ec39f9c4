WITH RECURSIVE unlinked AS (
    SELECT DISTINCT message_id, received_at, loan_id, m.amount, l.loan_id IS NOT NULL AS has_loan
    FROM gateway_messages m
    ANTI JOIN operations USING (message_id)
    LEFT JOIN loans l USING (loan_id)
    WHERE request = 'pay' AND status = 1
), repayments AS (
    SELECT operation_id, op_date, loan_id, list_sum(
        [p.amount FOR p IN legacy_postings IF p.is_active = 1 AND p.debit_key = legacy_id]
    ) AS amount
    FROM operations
    WHERE op_type = 2 AND is_deleted = 0 AND message_id IS NULL
), choices AS MATERIALIZED (
    SELECT u.*, row_number() OVER (ORDER BY NOT has_loan, received_at, message_id) AS turn, (
        SELECT coalesce(list(operation_id ORDER BY op_date, operation_id), [])
        FROM repayments r
        WHERE r.amount = u.amount AND (r.loan_id = u.loan_id OR NOT has_loan)
          AND op_date - received_at::DATE BETWEEN 0 AND 3
    ) AS fitting
    FROM unlinked u
), turns (turn, operation_id, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT c.turn, [id FOR id IN fitting IF NOT list_contains(taken, id)][1] AS chosen,
           list_append(taken, chosen)
    FROM turns t JOIN choices c ON c.turn = t.turn + 1
)
SELECT message_id, c.loan_id, c.amount, coalesce(len(fitting), 0) AS candidates, operation_id,
       (op_date - received_at::DATE)::INT AS days_later
FROM choices c JOIN turns USING (turn) LEFT JOIN repayments USING (operation_id)

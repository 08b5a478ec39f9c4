SELECT
    loan_id, line_no, contract_no,
    row_number() OVER (PARTITION BY loan_id ORDER BY due NULLS FIRST, line_no)::INT AS seq,
    due, (due - DATE '2026-06-15')::INT AS days_left, principal, interest, accrued, fine, fee
FROM debt_lines JOIN loans USING (loan_id)
WHERE list_mode = 1

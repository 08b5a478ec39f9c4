-- uses: recommended_payment
WITH compared AS (
    SELECT loan_id, amount AS new_amount, (
        SELECT coalesce(sum(
            principal + fine + fee + if(due > DATE '2026-06-15', interest, accrued)
        ), 0)
        FROM debt_lines d
        WHERE d.loan_id = r.loan_id AND list_mode = 1 AND (due IS NULL OR due <= DATE '2026-06-24')
    )::DECIMAL(28, 2) AS old_amount
    FROM recommended_payment r
    WHERE country = 'RU' AND branch = 'overdue'
      AND loan_id IN (SELECT loan_id FROM debt_lines WHERE list_mode = 1)
)
SELECT loan_id, old_amount, new_amount, (new_amount - old_amount)::DECIMAL(28, 2) AS difference
FROM compared

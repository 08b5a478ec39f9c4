WITH lines AS (
    SELECT *, coalesce(due < DATE '2026-06-15', true) AS is_past FROM debt_lines WHERE list_mode = 1
), totals AS (
    SELECT
        loan_id,
        sum(principal + accrued + fine + fee) AS payoff,
        sum(principal + accrued + fee) FILTER (is_past) AS body,
        sum(fine) FILTER (is_past) AS fines,
        DATE '2026-06-15' - min(due) FILTER (is_past) AS days
    FROM lines
    GROUP BY loan_id
), next_lines AS (
    SELECT loan_id, due, principal + interest + fine + fee AS amount
    FROM lines
    WHERE NOT is_past
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY due, line_no) = 1
)
SELECT
    loan_id,
    coalesce(payoff, 0)::DECIMAL(28, 2) AS payoff,
    coalesce(body, 0)::DECIMAL(28, 2) AS overdue_body,
    coalesce(fines, 0)::DECIMAL(28, 2) AS overdue_fine,
    coalesce(days, 0)::INT AS days_past_due,
    due AS next_due,
    coalesce(amount, 0)::DECIMAL(28, 2) AS next_amount
FROM totals LEFT JOIN next_lines USING (loan_id)

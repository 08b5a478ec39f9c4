-- uses: loan_arrears
WITH lines AS (
    SELECT
        d.*,
        due - DATE '2026-06-15' AS days_left,
        CASE WHEN country = 'KG' THEN round(interest::DECIMAL(28, 2) * 0.02) ELSE 0 END AS surcharge
    FROM debt_lines d JOIN loans USING (loan_id)
), asian AS (
    SELECT *, coalesce(country IN ('KZ', 'KG'), false) AS is_kz_or_kg FROM loans
), classified AS (
    SELECT *, CASE
        WHEN NOT is_kz_or_kg AND EXISTS (
            SELECT 1 FROM operations o
            WHERE o.operation_id = l.stop_operation_id AND is_deleted = 0
              AND op_date <= DATE '2026-06-15'
        ) THEN 'terminated'
        WHEN (
            SELECT min(coalesce(days_left, -1)) FROM lines d
            WHERE d.loan_id = l.loan_id AND list_mode = 1 AND (due IS NOT NULL OR NOT is_kz_or_kg)
        ) >= 0 THEN 'current'
        ELSE 'overdue'
    END AS branch
    FROM asian l
), instalments AS (
    SELECT loan_id, days_left AS instalment_in, principal + interest + surcharge AS instalment
    FROM lines
    WHERE list_mode = 0 AND days_left >= 0
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY due, line_no) = 1
), premiums AS (
    SELECT DISTINCT loan_id, insurance_due AS premium
    FROM (SELECT *, unnest(states) AS s FROM loans)
    WHERE country = 'KG' AND insurance_due > 0 AND contains(lower(product_code), '.ipf.')
      AND NOT contains(lower(product_code), '.ignore_insurance.')
      AND s.state = 1 AND s.is_deleted = 0
      AND TIMESTAMP '2026-06-30' BETWEEN s.valid_from AND s.valid_to
)
SELECT loan_id, country, branch, (coalesce(premium, 0) + coalesce(CASE
    WHEN branch = 'terminated' THEN payoff
    WHEN branch = 'overdue' AND country = 'RU' THEN overdue_body + overdue_fine
        + CASE WHEN overdue_body <= 0 OR next_due <= DATE '2026-06-25' THEN next_amount ELSE 0 END
    WHEN branch = 'overdue' THEN (
        SELECT sum(principal + fine + fee + surcharge + if(days_left > 0, interest, accrued))
        FROM lines d
        WHERE d.loan_id = l.loan_id AND list_mode = 1
          AND coalesce(days_left, 0) <= if(is_kz_or_kg, 20, 9)
    )
    WHEN country = 'KZ' AND is_restructured = 1 THEN instalment
    WHEN is_kz_or_kg AND instalment_in >= 20 THEN 0
    ELSE instalment
END, 0))::DECIMAL(28, 2) AS amount
FROM classified l
LEFT JOIN loan_arrears USING (loan_id)
LEFT JOIN instalments USING (loan_id)
LEFT JOIN premiums USING (loan_id)

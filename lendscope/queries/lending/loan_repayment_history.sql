WITH repaid AS (
    SELECT loan_id, op_date - s.due AS delay
    FROM (SELECT loan_id, op_date, unnest(splits) AS s FROM operations)
    WHERE s.is_active = 1 AND s.split_type < 7 AND s.principal + s.interest < 0 AND s.member_no = 0
)
SELECT
    loan_id,
    (SELECT count(*) FROM repaid r WHERE r.loan_id = l.loan_id) AS repayments,
    (SELECT count(*) FROM repaid r WHERE r.loan_id = l.loan_id AND delay > 0) AS late_repayments,
    (SELECT coalesce(max(delay), 0)::INT FROM repaid r WHERE r.loan_id = l.loan_id AND delay > 0)
        AS days_late,
    (
        SELECT max(period_end)
        FROM (SELECT loan_id, unnest(summary_ends) AS period_end FROM loans) e
        JOIN participants p USING (loan_id)
        WHERE e.loan_id = l.loan_id AND period_end < DATE '2026-06-15'
    ) AS last_close,
    EXISTS (
        SELECT 1
        FROM (SELECT loan_id, unnest(cessions) AS c FROM loans) x
        WHERE x.loan_id = l.loan_id AND c.status > 0 AND c.packet_date <= DATE '2026-06-15'
    ) AS is_cession
FROM loans l

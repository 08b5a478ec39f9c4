-- uses: recommended_payment, valid_states, valid_assignments
SELECT
    region_code,
    officer_id,
    count(*) AS loan_count,
    count(*) FILTER (branch = 'overdue') AS overdue_count,
    count(*) FILTER (branch = 'terminated') AS terminated_count,
    sum(r.amount)::DECIMAL(28, 2) AS amount
FROM recommended_payment r
JOIN loans USING (loan_id)
LEFT JOIN (
    SELECT * FROM valid_assignments
    QUALIFY assignment_id = max(assignment_id) OVER (PARTITION BY folder_id)
) USING (folder_id)
WHERE loan_id IN (SELECT loan_id FROM valid_states WHERE state = 1)
GROUP BY region_code, officer_id

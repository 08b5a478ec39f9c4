-- uses: valid_states, valid_assignments
SELECT
    folder_id,
    active_loans,
    CASE
        WHEN assignment_id IS NULL THEN 'unassigned'
        WHEN is_staffed THEN 'covered'
        ELSE 'officer_absent'
    END AS coverage,
    assignment_id,
    region_code,
    officer_id
FROM (
    SELECT folder_id, count(DISTINCT loan_id) AS active_loans
    FROM valid_states
    WHERE state = 1 AND folder_id IS NOT NULL
    GROUP BY folder_id
)
LEFT JOIN valid_assignments USING (folder_id)
QUALIFY row_number() OVER (PARTITION BY folder_id ORDER BY is_staffed DESC, assignment_id DESC) = 1

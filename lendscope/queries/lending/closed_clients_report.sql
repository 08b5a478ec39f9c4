-- uses: closed_client_exclusions, loan_repayment_history, valid_assignments, client_flags
WITH chosen AS (
    SELECT *
    FROM closed_client_exclusions
    JOIN loan_repayment_history USING (loan_id)
    JOIN valid_assignments USING (folder_id)
    WHERE NOT folder_active AND NOT client_active AND last_close IS NOT NULL AND is_staffed
    QUALIFY row_number() OVER (
        PARTITION BY region_code, client_id
        ORDER BY last_close DESC, days_late DESC, loan_id DESC, assignment_id DESC
    ) = 1
)
SELECT
    region_code, c.client_id,
    row_number() OVER (PARTITION BY region_code ORDER BY c.client_id) AS counter,
    loan_id, p.full_name, p.birth_date, p.citizenship, p.points, is_cession, is_stoplist,
    folder_name, o.full_name AS officer_name, doc_from, doc_to, f.stay_status, last_close, days_late
FROM chosen c
JOIN persons p ON p.client_id = c.client_id
JOIN client_flags f ON f.client_id = c.client_id
JOIN persons o ON o.client_id = c.officer_id
WHERE p.citizenship IS NOT NULL

-- uses: valid_states
SELECT
    loan_id,
    client_id,
    folder_id,
    EXISTS (
        SELECT 1 FROM valid_states s
        WHERE s.folder_id = l.folder_id AND state = 1 AND valid_from <= TIMESTAMP '2026-06-15'
    ) AS folder_active,
    EXISTS (
        SELECT 1 FROM participants p JOIN valid_states s USING (loan_id)
        WHERE p.client_id = l.client_id AND amount_approved > 0 AND state = 1
    ) AS client_active
FROM loans l
WHERE loan_id IN (SELECT loan_id FROM valid_states WHERE state = 2)

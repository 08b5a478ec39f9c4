-- uses: valid_states, client_flags
SELECT
    client_id, count(DISTINCT loan_id) AS active_loans, is_stoplist, doc_from, doc_to, stay_status
FROM client_flags
JOIN participants USING (client_id)
JOIN valid_states USING (loan_id)
WHERE state = 1 AND amount_approved > 0 AND (is_stoplist OR doc_from IS NOT NULL)
GROUP BY ALL

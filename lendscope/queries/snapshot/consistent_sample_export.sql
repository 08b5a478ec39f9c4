WITH RECURSIVE seeds AS (
    FROM loans WHERE loan_id % 20 = 0
), owned_operations AS (
    SELECT operation_id FROM operations SEMI JOIN seeds USING (loan_id)
    UNION
    SELECT o.operation_id FROM operations o JOIN owned_operations p ON o.parent_id = p.operation_id
), chosen (table_name, row_id, reason) AS (
    FROM (
        SELECT 'loans', loan_id, 'seed' FROM seeds
        UNION SELECT 'participants', record_id, 'owned' FROM participants JOIN seeds USING (loan_id)
        UNION SELECT 'debt_lines', loan_id, 'owned' FROM seeds
        UNION SELECT 'gateway_messages', message_id, 'owned'
              FROM gateway_messages JOIN seeds USING (loan_id)
        UNION SELECT 'operations', operation_id, 'owned' FROM owned_operations
        UNION SELECT 'postings', posting_id, 'owned'
              FROM postings JOIN owned_operations USING (operation_id)
        UNION SELECT 'assignments', assignment_id, 'owned'
              FROM assignments JOIN seeds USING (folder_id)
    )
), all_rows (table_name, row_id, targets, target_ids) AS (
    FROM (
        SELECT 'loans', loan_id, ['operations', 'persons'], [stop_operation_id, client_id]
        FROM loans
        UNION ALL SELECT 'participants', record_id, ['loans', 'persons'], [loan_id, client_id]
        FROM participants
        UNION ALL SELECT 'debt_lines', loan_id, ['loans'], [loan_id] FROM debt_lines
        UNION ALL SELECT 'gateway_messages', message_id, ['loans'], [loan_id] FROM gateway_messages
        UNION ALL SELECT 'operations', operation_id,
            ['operations', 'loans', 'gateway_messages', 'accounts'],
            [parent_id, loan_id, message_id, account_id]
        FROM operations
        UNION ALL SELECT 'postings', posting_id,
            ['operations', 'accounts', 'accounts'], [operation_id, debit_id, credit_id]
        FROM postings
        UNION ALL SELECT 'assignments', assignment_id, ['persons'], [officer_id] FROM assignments
        UNION ALL SELECT 'accounts', account_id, ['accounts'], [common_id] FROM accounts
        UNION ALL SELECT 'persons', client_id, [], [] FROM persons
    )
), sampled AS (
    SELECT table_name, row_id FROM chosen
    UNION
    SELECT unnest(targets), unnest(target_ids) FROM all_rows JOIN sampled USING (table_name, row_id)
)
SELECT table_name, row_id, coalesce(reason, 'referenced') AS reason, count(*) AS rows_written
FROM all_rows JOIN sampled USING (table_name, row_id) LEFT JOIN chosen USING (table_name, row_id)
GROUP BY ALL

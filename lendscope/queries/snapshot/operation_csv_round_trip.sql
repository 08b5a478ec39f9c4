SELECT
    operation_id, parent_id, loan_id, op_date, op_type, subtype, is_deleted,
    nullif(memo, '') AS memo
FROM operations

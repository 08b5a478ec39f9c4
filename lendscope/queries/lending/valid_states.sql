-- The loan states in force on the report date.
SELECT loan_id, folder_id, s.state, s.valid_from
FROM (SELECT loan_id, folder_id, unnest(states) AS s FROM loans)
WHERE s.is_deleted = 0 AND DATE '2026-06-15' BETWEEN s.valid_from::DATE AND s.valid_to

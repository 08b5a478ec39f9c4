-- uses: entries
-- Every catalog type with the name of its code and, if it is fixed-point, its default precision.
SELECT
    t.*, base_name,
    if(field_sub_type IN (1, 2), usual_precision, NULL) AS fixed_precision,
    if(field_sub_type = 1, 'NUMERIC', 'DECIMAL') AS fixed_name
FROM entries t
LEFT JOIN (VALUES
    (7, 'SMALLINT', 4), (8, 'INTEGER', 9), (9, 'QUAD', NULL), (10, 'FLOAT', NULL),
    (11, 'D_FLOAT', NULL), (12, 'DATE', NULL), (13, 'TIME', NULL), (14, 'CHAR', NULL),
    (16, 'BIGINT', 18), (23, 'BOOLEAN', NULL), (27, 'DOUBLE PRECISION', NULL),
    (35, 'TIMESTAMP', NULL), (37, 'VARCHAR', NULL), (261, 'BLOB', NULL)
) codes (field_type, base_name, usual_precision) USING (field_type)
WHERE kind = 'field'

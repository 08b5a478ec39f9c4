-- uses: first_pages
SELECT
    db_id, title AS function_name, description, params_in, params_out,
    coalesce(array_to_string(ddl, chr(10)), '') AS definition
FROM first_pages
WHERE object_kind = 'function'

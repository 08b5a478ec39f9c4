-- uses: first_pages
WITH procedures AS (
    SELECT *, regexp_extract_all(upper(array_to_string(ddl, ';')), '[\pL\p{Nd}_$]+|\S') AS tokens
    FROM first_pages
    WHERE object_kind = 'procedure'
), calls AS (
    SELECT db_id, title AS caller, token AS title
    FROM (SELECT db_id, title, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
          FROM procedures) t
    WINDOW source AS (PARTITION BY db_id, t.title ORDER BY n)
    QUALIFY lag(token, 2) OVER source = 'EXECUTE' AND lag(token) OVER source = 'PROCEDURE'
        OR lag(token) OVER source = 'FROM' AND lead(token) OVER source = '('
), known_calls AS (
    SELECT DISTINCT db_id, caller, title AS callee FROM calls JOIN procedures USING (db_id, title)
)
SELECT
    db_id, title AS procedure_name, description, params_in + params_out AS param_count,
    ARRAY(SELECT callee FROM known_calls c WHERE c.db_id = p.db_id AND caller = title ORDER BY 1)
        AS uses,
    ARRAY(SELECT caller FROM known_calls c WHERE c.db_id = p.db_id AND callee = title ORDER BY 1)
        AS called_by
FROM procedures p

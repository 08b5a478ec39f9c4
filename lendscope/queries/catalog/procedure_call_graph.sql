-- uses: entries
WITH tokenised AS (
    SELECT db_id, object_name, regexp_extract_all(upper(source_text), '[\pL\p{Nd}_$]+|\S') AS tokens
    FROM entries
    WHERE kind = 'procedure'
), calls AS (
    SELECT db_id, object_name AS caller, token
    FROM (SELECT db_id, object_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
          FROM tokenised)
    WINDOW source AS (PARTITION BY db_id, object_name ORDER BY n)
    QUALIFY lag(token, 2) OVER source = 'EXECUTE' AND lag(token) OVER source = 'PROCEDURE'
        OR lag(token) OVER source = 'FROM' AND lead(token) OVER source = '('
)
SELECT c.db_id, caller, p.object_name AS callee, count(*) AS call_count
FROM calls c JOIN tokenised p ON p.db_id = c.db_id AND upper(p.object_name) = token
GROUP BY ALL

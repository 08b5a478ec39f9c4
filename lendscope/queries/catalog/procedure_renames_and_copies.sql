-- uses: entries
WITH procedures AS (
    SELECT
        db_id,
        object_name AS name,
        [lower(word) FOR word IN regexp_extract_all(source_text, '[\p{L}\p{Nd}_$]+')] AS words,
        list_distinct([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)])
            AS triples
    FROM entries
    WHERE kind = 'procedure'
), compared AS (
    SELECT
        s.db_id,
        s.previous_db_id,
        o.name AS old_name,
        n.name AS new_name,
        len(list_intersect(o.triples, n.triples)) AS in_both,
        len(o.triples) + len(n.triples) - in_both AS in_either,
        NOT EXISTS (FROM procedures p WHERE p.db_id = s.db_id AND p.name = o.name) AS gone,
        NOT EXISTS (FROM procedures p WHERE p.db_id = s.previous_db_id AND p.name = n.name) AS fresh
    FROM (SELECT DISTINCT db_id, previous_db_id FROM entries WHERE kind = 'snapshot') s
    JOIN procedures o ON o.db_id = s.previous_db_id
    JOIN procedures n ON n.db_id = s.db_id AND n.name <> o.name
)
SELECT db_id, previous_db_id, old_name, new_name, in_both / in_either AS similarity, CASE
    WHEN gone AND fresh THEN 'renamed' WHEN fresh THEN 'copied' WHEN gone THEN 'merged' ELSE 'twin'
END AS verdict
FROM compared
WHERE in_both > 0 AND 10 * in_both >= 7 * in_either

-- uses: entries, user_tables
-- Each procedure with the user tables whose name is a word of its source.
SELECT DISTINCT w.db_id, procedure_name, table_name
FROM (
    SELECT
        db_id, object_name AS procedure_name,
        unnest(regexp_split_to_array(source_text, '[^\pL\p{Nd}_$]+')) AS word
    FROM entries
    WHERE kind = 'procedure'
) w
JOIN user_tables t ON t.db_id = w.db_id AND upper(table_name) = upper(word)

-- uses: entries, first_pages
WITH listed AS (
    SELECT p.db_id, object_kind, title, direction, regexp_extract_all(
        source_text, '(?is)<tr class="' || direction || '">(.*?)</tr>', 1
    ) AS table_rows
    FROM (SELECT *, unnest(['in', 'out']) AS direction FROM first_pages) p
    JOIN entries e ON e.db_id = p.db_id AND e.kind = 'page' AND e.object_name = p.page
    WHERE object_kind IN ('procedure', 'function')
), parameters AS (
    SELECT *, list_transform(
        regexp_extract_all(table_row, '(?is)<td>(.*?)</td>', 1),
        lambda cell: regexp_replace(cell, '<[^>]*>', '', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&').trim(' ')
    ) AS cells
    FROM (
        SELECT *, unnest(table_rows) AS table_row, generate_subscripts(table_rows, 1) AS n
        FROM listed
    )
)
SELECT
    db_id, object_kind, title AS routine_name, direction, n::INT AS position,
    cells[1] AS parameter_name, cells[2] AS parameter_type
FROM parameters

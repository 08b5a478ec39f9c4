-- uses: table_degrees, links
WITH core AS (
    SELECT
        db_id, table_name,
        row_number() OVER (PARTITION BY db_id ORDER BY links_total DESC, table_name)::INT AS place,
        links_total
    FROM table_degrees
    QUALIFY place <= 22
)
SELECT *, ARRAY(
    SELECT DISTINCT parent
    FROM links l JOIN core p ON p.db_id = l.db_id AND p.table_name = parent
    WHERE l.db_id = c.db_id AND child = c.table_name
    ORDER BY parent
) AS core_parents
FROM core c

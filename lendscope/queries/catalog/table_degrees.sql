-- uses: user_tables, links
SELECT *, links_out + links_in AS links_total
FROM (
    SELECT
        *,
        (SELECT count(*) FROM links l WHERE l.db_id = t.db_id AND child = table_name) AS links_out,
        (SELECT count(*) FROM links l WHERE l.db_id = t.db_id AND parent = table_name) AS links_in
    FROM user_tables t
)

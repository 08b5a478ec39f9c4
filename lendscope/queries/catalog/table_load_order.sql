-- uses: user_tables, links
WITH RECURSIVE ancestors AS (
    SELECT db_id, table_name, table_name AS ancestor FROM user_tables
    UNION
    SELECT a.db_id, table_name, parent
    FROM ancestors a JOIN links l ON l.db_id = a.db_id AND child = ancestor
), grouped AS (
    SELECT a.db_id, a.table_name, min(a.ancestor) AS load_group, count(*) AS group_size
    FROM ancestors a
    JOIN ancestors b
      ON b.db_id = a.db_id AND b.table_name = a.ancestor AND b.ancestor = a.table_name
    GROUP BY a.db_id, a.table_name
), group_links AS (
    SELECT DISTINCT l.db_id, p.load_group, c.load_group AS child_group
    FROM links l
    JOIN grouped c ON c.db_id = l.db_id AND c.table_name = child
    JOIN grouped p ON p.db_id = l.db_id AND p.table_name = parent
    WHERE c.load_group <> p.load_group
), paths AS (
    SELECT db_id, load_group, 0 AS steps FROM grouped
    UNION
    SELECT db_id, child_group, steps + 1 FROM paths JOIN group_links USING (db_id, load_group)
)
SELECT db_id, table_name, load_group, group_size, max(steps) AS load_level
FROM grouped JOIN paths USING (db_id, load_group)
GROUP BY ALL

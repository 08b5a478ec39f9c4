-- uses: schema_core, table_mentions
SELECT
    db_id, procedure_name,
    row_number() OVER (PARTITION BY db_id ORDER BY hub_count DESC, procedure_name)::INT AS place,
    hub_count, hubs
FROM (
    SELECT
        db_id, procedure_name, count(*)::INT AS hub_count,
        list(table_name ORDER BY table_name) AS hubs
    FROM table_mentions JOIN schema_core USING (db_id, table_name)
    WHERE place <= 10
    GROUP BY db_id, procedure_name
)
WHERE hub_count >= 2
QUALIFY place <= 14

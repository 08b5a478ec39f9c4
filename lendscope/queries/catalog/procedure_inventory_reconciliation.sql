-- uses: entries, first_pages
SELECT db_id, procedure_name, CASE
    WHEN exported.db_id IS NULL THEN 'catalog_only'
    WHEN listed.db_id IS NULL THEN 'export_only'
    ELSE 'both'
END AS presence
FROM (
    SELECT DISTINCT db_id, upper(object_name) AS procedure_name
    FROM entries
    WHERE kind = 'procedure' AND db_id IN (SELECT db_id FROM entries WHERE kind = 'page')
) listed
FULL JOIN (
    SELECT db_id, title AS procedure_name FROM first_pages WHERE object_kind = 'procedure'
) exported USING (db_id, procedure_name)

-- uses: entries
WITH prefixed AS (
    SELECT
        db_id, object_name AS procedure_name,
        regexp_extract(upper(object_name), '^(UXP\$|CARD|CHECK_|FIND_|GET_|HP_|PRINT_)') AS given,
        if(given = '', upper(left(object_name, strpos(object_name, '_'))), '') AS candidate
    FROM entries
    WHERE kind = 'procedure'
), sorted AS (
    SELECT *, CASE
        WHEN given <> '' THEN 'given'
        WHEN candidate <> '' AND count(*) OVER (PARTITION BY db_id, candidate) >= 5 THEN 'found'
        ELSE 'other'
    END AS origin
    FROM prefixed
)
SELECT
    db_id, procedure_name, if(origin = 'other', 'Other', given || candidate) AS category, origin,
    count(*) OVER (PARTITION BY db_id, category) AS category_size
FROM sorted

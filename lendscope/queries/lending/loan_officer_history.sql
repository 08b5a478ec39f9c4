-- Nothing changes between two bounds of a loan's intervals, so only those days are looked at.
WITH active AS (
    SELECT loan_id, folder_id, s.valid_from::DATE AS valid_from, s.valid_to
    FROM (SELECT *, unnest(states) AS s FROM loans)
    WHERE s.state = 1 AND s.is_deleted = 0
), posts AS (
    SELECT client_id AS officer_id, s.region_code, s.valid_from, s.valid_to
    FROM (SELECT client_id, unnest(staff) AS s FROM persons)
    WHERE s.status = 1 AND s.is_working = 1
), bounds AS (
    SELECT DISTINCT loan_id, folder_id, unnest([
        l.valid_from, l.valid_to + 1, a.valid_from, a.valid_to + 1, p.valid_from, p.valid_to + 1
    ]) AS day
    FROM active l LEFT JOIN assignments a USING (folder_id) LEFT JOIN posts p USING (officer_id)
), judged AS (
    SELECT b.loan_id, day, a.region_code, a.officer_id, CASE
        WHEN l.loan_id IS NULL THEN 'inactive'
        WHEN p.officer_id IS NOT NULL THEN 'covered'
        WHEN a.assignment_id IS NOT NULL THEN 'officer_absent'
        ELSE 'unassigned'
    END AS coverage
    FROM bounds b
    LEFT JOIN active l ON l.loan_id = b.loan_id AND day BETWEEN l.valid_from AND l.valid_to
    LEFT JOIN (FROM assignments WHERE is_deleted = 0) a
        ON a.folder_id = b.folder_id AND day BETWEEN a.valid_from AND a.valid_to
    LEFT JOIN posts p ON p.officer_id = a.officer_id AND p.region_code = a.region_code
        AND day BETWEEN p.valid_from AND p.valid_to
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY b.loan_id, day ORDER BY p.officer_id IS NULL, a.assignment_id DESC
    ) = 1
), changes AS (
    FROM judged
    QUALIFY (coverage, region_code, officer_id) IS DISTINCT FROM
        lag((coverage, region_code, officer_id)) OVER (PARTITION BY loan_id ORDER BY day)
)
SELECT
    loan_id,
    day AS first_day,
    lead(day) OVER (PARTITION BY loan_id ORDER BY day) - 1 AS last_day,
    coverage,
    region_code,
    officer_id
FROM changes
QUALIFY coverage <> 'inactive'

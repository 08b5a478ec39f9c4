-- The assignments in force on the report date, and whether the officer works in their region.
SELECT a.*, EXISTS (
    SELECT 1
    FROM (SELECT client_id, unnest(staff) AS s FROM persons) p
    WHERE p.client_id = a.officer_id AND s.region_code = a.region_code AND s.status = 1
      AND s.is_working = 1 AND DATE '2026-06-15' BETWEEN s.valid_from AND s.valid_to
) AS is_staffed
FROM assignments a
WHERE a.is_deleted = 0 AND DATE '2026-06-15' BETWEEN a.valid_from AND a.valid_to

WITH legacy AS (
    SELECT operation_id, coalesce(sum(e.amount), 0)::DECIMAL(28, 2) AS legacy_amount
    FROM (SELECT operation_id, unnest(legacy_postings) AS e FROM operations)
    WHERE e.is_active = 1
    GROUP BY operation_id
), unified AS (
    SELECT operation_id, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS unified_amount
    FROM postings
    WHERE is_active = 1 AND operation_id IS NOT NULL
    GROUP BY operation_id
)
SELECT operation_id, legacy_amount, unified_amount, CASE
    WHEN legacy_amount IS NULL THEN 'unified_only'
    WHEN unified_amount IS NULL THEN 'legacy_only'
    ELSE 'amount'
END AS problem
FROM legacy FULL JOIN unified USING (operation_id)
WHERE legacy_amount IS DISTINCT FROM unified_amount

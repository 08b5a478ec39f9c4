-- uses: reported_fees, payment_operations
WITH live AS (
    SELECT t.message_id AS id, o.*
    FROM payment_operations t JOIN operations o USING (operation_id)
    WHERE o.is_deleted = 0
), legacy AS (
    SELECT id, e.* FROM (SELECT id, unnest(legacy_postings) AS e FROM live) WHERE e.is_active = 1
), unified AS (
    SELECT id, p.amount, p.tax_debit = if(s.tax_kind = 1, 0, p.amount) AS is_right
    FROM live
    JOIN postings p USING (operation_id)
    JOIN accounts a ON a.account_id = p.debit_id
    LEFT JOIN lookups s ON s.kind = 'system' AND s.ref_key = a.system_key
    WHERE p.is_active = 1 AND a.code LIKE '20701%'
), receipts AS (
    SELECT id, r.* FROM (SELECT id, unnest(receipts) AS r FROM live) WHERE r.is_deleted = 0
), checked AS (
    SELECT
        m.message_id,
        (m.status = 1) IS TRUE AS processed,
        EXISTS (FROM live WHERE id = m.message_id AND op_type = 2) AS repaid,
        NOT EXISTS (FROM live WHERE id = m.message_id AND subtype = 36) AND NOT EXISTS (
            FROM legacy JOIN lookups ON kind = 'gateway' AND fee_legacy_id = debit_key
            WHERE id = m.message_id AND ref_key = m.gateway
        ) AS no_fee,
        EXISTS (FROM live WHERE id = m.message_id AND account_kind = 2)
            AND NOT EXISTS (FROM live WHERE id = m.message_id AND account_kind <> 2) AS kind_ok,
        (m.amount = (
            SELECT sum(e.amount) FROM legacy e JOIN lookups ON ref_key = debit_key
            WHERE id = m.message_id AND kind = 'legacy' AND code = '57-03/1'
        )) IS TRUE AS legacy_ok,
        (m.amount = (SELECT sum(u.amount) FROM unified u WHERE id = m.message_id)) IS TRUE
            AS unified_ok,
        EXISTS (FROM unified WHERE id = m.message_id)
            AND NOT EXISTS (FROM unified WHERE id = m.message_id AND is_right IS NOT TRUE)
            AS tax_ok,
        CASE (SELECT count(*) FROM receipts WHERE id = m.message_id)
            WHEN 0 THEN NOT EXISTS (
                FROM (SELECT id, unnest(splits) AS s FROM live)
                WHERE id = m.message_id AND s.interest < 0
            )
            WHEN 1 THEN EXISTS (
                FROM receipts
                WHERE id = m.message_id
                  AND register_kind = 1 AND is_return = 0 AND is_correction = 0
            )
            ELSE false
        END AS receipt_ok
    FROM reported_fees m
    WHERE is_digital
)
SELECT *, processed AND repaid AND no_fee AND kind_ok AND legacy_ok AND unified_ok AND tax_ok
    AND receipt_ok AS passed
FROM checked

-- uses: reported_fees
WITH decided AS (
    SELECT m.*, g.legacy_id, g.fee_legacy_id, if(is_digital, 0, reported_fee) AS fee, CASE
        WHEN is_digital THEN '57-03/1'
        WHEN m.country = 'RU' AND contains(lower(l.product_code), '.partner_pack.')
            THEN if(gateway = 'gate_b', '52-03/9', '52-03/8')
    END AS account_number
    FROM reported_fees m
    JOIN lookups g ON g.kind = 'gateway' AND g.ref_key = m.gateway AND g.title <> ''
    LEFT JOIN loans l ON l.loan_id = m.loan_id
)
SELECT
    message_id,
    gateway,
    is_digital,
    CASE WHEN account_number IS NULL THEN d.legacy_id ELSE (
        SELECT min(ref_key) FROM lookups a
        WHERE a.kind = 'legacy' AND a.code = account_number
          AND a.region_code = 'HQ' AND a.currency = '810'
    ) END AS debit_key,
    fee::DECIMAL(18, 2) AS fee,
    (fee <> 0) IS TRUE AS fee_due,
    if(coalesce(fee_legacy_id, '') = '', 3, 2) AS account_kind
FROM decided d

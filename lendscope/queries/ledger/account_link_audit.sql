SELECT
    l.ref_key AS legacy_key, l.code AS legacy_number, l.account_id, a.code AS account_code,
    a.title AS account_title, a.account_id IS NOT NULL AS is_linked
FROM lookups l LEFT JOIN accounts a ON a.account_id = l.account_id
WHERE l.kind = 'legacy'

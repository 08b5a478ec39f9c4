SELECT
    a.account_id, s.tax_kind AS system_kind, b.tax_kind AS balance_kind,
    coalesce(s.tax_kind, b.tax_kind, 0) AS tax_kind,
    (s.tax_kind <> b.tax_kind) IS TRUE AS is_overridden
FROM accounts a
LEFT JOIN lookups s ON s.kind = 'system' AND s.ref_key = a.system_key
LEFT JOIN lookups b ON b.kind = 'balance' AND b.ref_key = a.code[:5]

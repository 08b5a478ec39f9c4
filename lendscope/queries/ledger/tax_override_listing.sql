SELECT DISTINCT a.code[:5] AS balance_code, s.code AS system_code, s.tax_kind
FROM accounts a JOIN lookups s ON s.kind = 'system' AND s.ref_key = a.system_key
WHERE regexp_matches(a.code, '^(20202|20501|20701)')

SELECT
    ref_key AS system_key, code AS system_code, s.tax_kind AS old_tax_kind,
    if(changed, 1, s.tax_kind) AS tax_kind, changed,
    (SELECT count(*) FROM accounts a WHERE a.system_key = s.ref_key AND changed)
        AS accounts_affected
FROM (
    SELECT *, (code IN ('cash.till', 'bank.current', 'bank.digital')) IS TRUE
        AND tax_kind IS DISTINCT FROM 1 AS changed
    FROM lookups
    WHERE kind = 'system'
) s

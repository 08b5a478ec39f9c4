-- Every posting with its summary accounts and whether it is exported or why not.
SELECT p.*, d.common_id AS debit_common_id, c.common_id AS credit_common_id, CASE
    WHEN p.is_active IS DISTINCT FROM 1 THEN 'inactive'
    WHEN ds.ref_key IS NULL OR cs.ref_key IS NULL THEN 'unmatched'
    WHEN ds.code IN ('bank.current', 'bank.special') AND cs.code = 'gateways.cleared'
        THEN 'excluded'
    WHEN (ds.code IS NULL OR ds.code IN ('bank.current', 'bank.special'))
        AND (cs.code IS NULL OR cs.code = 'gateways.cleared') THEN 'undecided'
    WHEN ds.is_exported = 1 OR cs.is_exported = 1 OR d.code LIKE '20701%' OR c.code LIKE '20701%'
        OR EXISTS (
            SELECT 1 FROM lookups r
            WHERE r.kind = 'export_pair' AND r.debit_code = d.code AND r.credit_code = c.code
        )
        OR c.region_code <> 'HQ' AND EXISTS (
            SELECT 1 FROM lookups r
            WHERE r.kind = 'export_prefix'
              AND starts_with(d.code, r.debit_code) AND starts_with(c.code, r.credit_code)
        ) THEN 'exported'
    ELSE 'no_rule'
END AS fate
FROM postings p
LEFT JOIN accounts d ON d.account_id = p.debit_id
LEFT JOIN accounts c ON c.account_id = p.credit_id
LEFT JOIN lookups ds ON ds.kind = 'system' AND ds.ref_key = d.system_key
LEFT JOIN lookups cs ON cs.kind = 'system' AND cs.ref_key = c.system_key

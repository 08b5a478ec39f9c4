SELECT ref_key AS balance_code, title, tax_kind, CASE tax_kind
    WHEN 0 THEN 'tax equals book'
    WHEN 1 THEN 'tax is zero'
    WHEN 2 THEN 'may differ'
END AS tax_kind_name
FROM lookups
WHERE kind = 'balance' AND ref_key IN ('202', '20202', '205', '20501', '207', '20701')

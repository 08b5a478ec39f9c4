-- uses: parsed_messages
-- Each payment with its digital mark and the fee that it states, before any waiver.
SELECT *, (country = 'RU' AND method_key = 'cr') IS TRUE AS is_digital, CASE
    WHEN (gateway IN ('gate_a', 'gate_b', 'gate_c', 'gate_d')) IS NOT TRUE THEN 0
    WHEN trim(fee_text, ' ') = '' THEN 0
    WHEN regexp_full_match(fee_text, ' *-?[0-9]{1,16}([.][0-9]{1,2})? *')
        THEN -try_cast(fee_text AS DECIMAL(18, 2))
END::DECIMAL(18, 2) AS reported_fee
FROM parsed_messages
WHERE request = 'pay'

-- uses: payment_routing
SELECT message_id, CASE
    WHEN account_kind IS NULL THEN 'skipped'
    WHEN debit_key IS NULL THEN 'no_account'
    WHEN fee IS NULL THEN 'bad_fee'
    ELSE 'routed'
END AS outcome, debit_key, fee, account_kind
FROM (SELECT DISTINCT message_id FROM gateway_messages WHERE request = 'pay')
LEFT JOIN payment_routing USING (message_id)

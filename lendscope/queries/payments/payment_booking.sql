-- uses: payment_routing, duplicate_payments
WITH legacy AS (
    FROM lookups WHERE kind = 'legacy'
), linked AS (
    SELECT ref_key, account_id FROM legacy SEMI JOIN accounts USING (account_id)
), own AS (
    FROM loan_accounts SEMI JOIN accounts USING (account_id) SEMI JOIN legacy l
        ON l.ref_key = loan_accounts.legacy_id
), screened AS (
    SELECT m.message_id, m.received_at, m.loan_id, m.amount, r.fee, CASE
        WHEN m.message_id IN (SELECT unnest(message_ids[2:]) FROM duplicate_payments)
            THEN 'duplicate'
        WHEN r.fee IS NULL OR coalesce(m.amount, 0) <= 0 THEN 'bad_amount'
        WHEN l.loan_id IS NULL THEN 'no_loan'
        WHEN d.ref_key IS NULL OR i.role IS NULL OR p.role IS NULL OR fee_due AND f.ref_key IS NULL
            THEN 'no_account'
    END AS reason,
    {'key': d.ref_key, 'id': d.account_id} AS receiving,
    {'key': f.ref_key, 'id': f.account_id} AS fees,
    {'key': i.legacy_id, 'id': i.account_id} AS interest,
    {'key': p.legacy_id, 'id': p.account_id} AS principal
    FROM payment_routing r
    JOIN (SELECT DISTINCT * FROM gateway_messages WHERE status = 1) m USING (message_id)
    JOIN lookups g ON g.ref_key = r.gateway
    LEFT JOIN loans l ON l.loan_id = m.loan_id
    LEFT JOIN linked d ON d.ref_key = r.debit_key
    LEFT JOIN linked f ON f.ref_key = g.fee_legacy_id
    LEFT JOIN own i ON i.loan_id = m.loan_id AND i.role = 'interest'
    LEFT JOIN own p ON p.loan_id = m.loan_id AND p.role = 'principal'
), booked AS (
    SELECT *, sum(amount) OVER (PARTITION BY loan_id ORDER BY received_at, message_id) AS paid
    FROM screened
    WHERE reason IS NULL
), debts AS (
    SELECT *, sum(debt) OVER (PARTITION BY loan_id ORDER BY due NULLS FIRST, line_no, part) AS owed
    FROM (
        SELECT loan_id, due, line_no, unnest(['charges', 'interest', 'principal']) AS part,
               greatest(unnest([charges, interest, principal]), 0) AS debt
        FROM opening_debts
    )
), shares AS (
    SELECT message_id, part,
           sum(greatest(least(paid, owed) - greatest(paid - amount, owed - debt), 0)) AS share
    FROM booked JOIN debts USING (loan_id)
    GROUP BY ALL
), entries (message_id, entry, amount, debit, credit) AS (
    SELECT message_id, part, share, receiving, if(part = 'principal', principal, interest)
    FROM booked JOIN shares USING (message_id)
    UNION ALL
    SELECT message_id, 'excess', amount - coalesce(sum(share), 0), receiving, principal
    FROM booked LEFT JOIN shares USING (message_id)
    GROUP BY message_id, amount, receiving, principal
    UNION ALL SELECT message_id, 'fee', fee, fees, receiving FROM booked
    UNION ALL SELECT message_id, 'receipt', share, NULL, NULL FROM shares WHERE part = 'interest'
    UNION ALL SELECT message_id, reason, NULL, NULL, NULL FROM screened WHERE reason IS NOT NULL
)
SELECT message_id, entry, amount::DECIMAL(18, 2) AS amount, debit.key AS debit_key,
       credit.key AS credit_key, debit.id AS debit_id, credit.id AS credit_id
FROM entries
WHERE amount IS DISTINCT FROM 0

-- uses: parsed_messages, payment_legacy_postings
WITH paid AS (
    SELECT * FROM parsed_messages
    WHERE gateway IN ('gate_a', 'gate_b') AND request = 'pay' AND status = 1
      AND transaction_id IS NOT NULL
)
SELECT
    message_id, operation_id, posting_no, transaction_id, m.amount, method, fee_text,
    debit_number, p.amount AS posted
FROM paid m
JOIN operations USING (message_id)
JOIN payment_legacy_postings p USING (message_id, operation_id)
WHERE transaction_id NOT IN (
    SELECT transaction_id FROM paid WHERE method_key = 'cr' ORDER BY message_id DESC LIMIT 1
)
ORDER BY message_id DESC, operation_id, posting_no
LIMIT 5

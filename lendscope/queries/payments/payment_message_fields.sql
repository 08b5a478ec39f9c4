-- uses: parsed_messages
SELECT message_id, transaction_id, request, status, gateway, loan_id, amount, method, fee_text
FROM parsed_messages

-- Each message once, with its payment method and fee as sent.
WITH messages AS (
    SELECT DISTINCT * FROM gateway_messages
), located AS (
    SELECT
        message_id, payload, name,
        payload[nullif(strpos(payload, '<' || name || '>'), 0) + length(name) + 2:] AS after_tag
    FROM (SELECT *, unnest(['MNT_PAYMENT_METHOD', 'MNT_FEE']) AS name FROM messages)
), fields AS (
    SELECT message_id, name, coalesce(CASE
        WHEN payload LIKE '<%'
            THEN left(after_tag, nullif(strpos(after_tag, '</' || name || '>'), 0) - 1)
        ELSE list_filter(string_split(payload, '&'), lambda piece: starts_with(piece, name || '='))
            [1][length(name) + 2:]
    END, '') AS text
    FROM located
)
SELECT m.*, method.text AS method, lower(trim(method.text, ' ')) AS method_key, fee.text AS fee_text
FROM messages m
JOIN fields method ON method.message_id = m.message_id AND method.name = 'MNT_PAYMENT_METHOD'
JOIN fields fee ON fee.message_id = m.message_id AND fee.name = 'MNT_FEE'

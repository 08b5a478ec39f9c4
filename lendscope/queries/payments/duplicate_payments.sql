WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY gateway, transaction_id ORDER BY received_at, message_id
    ) AS attempt
    FROM (SELECT DISTINCT * FROM gateway_messages)
    WHERE request = 'pay' AND status = 1 AND gateway IS NOT NULL AND transaction_id IS NOT NULL
)
SELECT
    gateway, transaction_id, list(message_id ORDER BY attempt) AS message_ids,
    min(received_at) AS first_at, max(received_at) AS last_at,
    coalesce(sum(amount) FILTER (attempt > 1), 0)::DECIMAL(28, 2) AS excess_amount
FROM numbered
GROUP BY gateway, transaction_id
HAVING count(*) > 1

-- uses: parsed_messages
SELECT
    date_trunc('hour', received_at) AS hour_start, gateway, method_key AS method,
    count(*) AS payments, count(*) FILTER (status IS DISTINCT FROM 1) AS unprocessed,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM parsed_messages
WHERE request = 'pay'
GROUP BY hour_start, gateway, method_key

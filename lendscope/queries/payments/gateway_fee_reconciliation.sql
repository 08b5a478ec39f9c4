-- uses: payment_routing, payment_operations
WITH compared AS (
    SELECT r.gateway, received_at::DATE AS received_on, fee, (
        SELECT coalesce(sum(p.amount), 0)
        FROM payment_operations o JOIN postings p USING (operation_id)
        WHERE o.message_id = r.message_id AND subtype = 36 AND is_deleted = 0 AND is_active = 1
    ) AS booked
    FROM payment_routing r JOIN (SELECT DISTINCT * FROM gateway_messages) USING (message_id)
    WHERE status = 1
)
SELECT
    gateway, received_on, count(*) AS payments,
    coalesce(sum(fee), 0)::DECIMAL(28, 2) AS expected_fee,
    sum(booked)::DECIMAL(28, 2) AS booked_fee,
    count(*) - count(fee) AS unreadable,
    count(*) FILTER (fee <> booked) AS mismatched
FROM compared
GROUP BY gateway, received_on

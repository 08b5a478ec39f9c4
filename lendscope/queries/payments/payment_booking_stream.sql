SELECT
    message_id, received_at, count(posting_id) AS posting_count, min(entered_at) AS booked_at,
    CASE
        WHEN posting_count = 0 THEN 'unbooked'
        WHEN booked_at > received_at + INTERVAL 1 HOUR THEN 'late'
        ELSE 'on_time'
    END AS timeliness
FROM (
    SELECT DISTINCT message_id, received_at
    FROM gateway_messages
    WHERE request = 'pay' AND status IN (0, 1)
)
LEFT JOIN (
    FROM operations JOIN postings USING (operation_id) WHERE is_active = 1
) USING (message_id)
GROUP BY message_id, received_at

-- uses: payment_routing
WITH intakes AS (
    SELECT message_id, legacy_id, account_kind
    FROM operations
    WHERE is_deleted = 0 AND account_kind IS NOT NULL
), counted AS (
    SELECT *, (SELECT count(*) FROM intakes i WHERE i.message_id = r.message_id) AS intake_count
    FROM payment_routing r
    WHERE message_id IN (SELECT message_id FROM gateway_messages WHERE status = 1)
)
SELECT
    r.message_id,
    CASE
        WHEN intake_count = 0 THEN 'not_booked'
        WHEN intake_count > 1 THEN 'booked_twice'
        WHEN debit_key IS DISTINCT FROM i.legacy_id THEN 'wrong_account'
        WHEN r.account_kind <> i.account_kind THEN 'wrong_kind'
    END AS problem,
    intake_count, debit_key AS expected_key, i.legacy_id AS booked_key,
    r.account_kind AS expected_kind, i.account_kind AS booked_kind
FROM counted r LEFT JOIN intakes i ON i.message_id = if(intake_count = 1, r.message_id, NULL)
WHERE problem IS NOT NULL

-- uses: bureau_event_queue, contact_state_stream
WITH mobiles AS (
    SELECT client_id, phone_id FROM contact_state_stream
    WHERE contact_kind = 0 AND is_main = 1 AND is_deleted = 0
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, change_id DESC) = 1
), waiting AS (
    SELECT e.*, country, loan_id, p.client_id, row_number() OVER (
        PARTITION BY country ORDER BY event_date NULLS FIRST, record_id, event_type NULLS FIRST
    ) - 1 AS earlier
    FROM (
        SELECT DISTINCT record_id, event_type, event_date FROM bureau_event_queue WHERE status = 0
    ) e
    JOIN participants p USING (record_id)
    LEFT JOIN loans USING (loan_id)
)
SELECT record_id, event_type, event_date, country, earlier // 500 + 1 AS packet_no,
       (earlier % 500 + 1)::INT AS place, loan_id, client_id, full_name, email, phone_id, phone_no
FROM waiting
LEFT JOIN persons USING (client_id)
LEFT JOIN mobiles USING (client_id)
LEFT JOIN phones USING (phone_id)

-- uses: proposed_events
SELECT DISTINCT record_id, event_date, event_type, 0 AS status
FROM proposed_events
WHERE is_main = 1

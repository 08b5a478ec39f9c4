-- uses: bureau_event_stream
SELECT record_id, q.event_type, q.event_date, q.status, false AS is_new
FROM (SELECT record_id, unnest(queued) AS q FROM participants)
UNION ALL
SELECT record_id, event_type, event_date, status, true FROM bureau_event_stream

-- uses: proposed_events
SELECT
    record_id, event_date, event_type, count(DISTINCT change_id) AS change_count,
    count(*) FILTER (is_main = 1) > 0 AS has_main
FROM proposed_events
WHERE loan_id IN (
    SELECT loan_id
    FROM (SELECT loan_id, unnest(states) AS s FROM loans)
    WHERE s.state = 1 AND s.is_deleted = 0
)
GROUP BY record_id, event_date, event_type

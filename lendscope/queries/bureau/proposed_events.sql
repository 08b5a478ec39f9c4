-- One row per change of a mobile number and reported record that lacks the event of that day.
SELECT record_id, loan_id, changed_at::DATE AS event_date, e.event_type, change_id, is_main
FROM contact_changes c
JOIN participants p USING (client_id)
JOIN lookups e ON e.kind = 'enum' AND e.title = 'bureau_event' AND e.code LIKE '1.9%'
WHERE contact_kind = 0 AND is_deleted = 0 AND is_reported = 1 AND e.event_type IS NOT NULL
  AND CASE op
      WHEN 'I' THEN new_phone_id IS NOT NULL
      WHEN 'U' THEN new_phone_id IS DISTINCT FROM old_phone_id
  END
  AND NOT EXISTS (
      FROM (SELECT record_id, unnest(queued) AS q FROM participants) x
      WHERE x.record_id = p.record_id AND q.event_type = e.event_type
        AND q.event_date = c.changed_at::DATE
  )

SELECT DISTINCT
    contact_id, client_id, new_phone_id AS phone_id, contact_kind, is_main, is_deleted, change_id,
    changed_at
FROM contact_changes c
WHERE op <> 'D' AND NOT EXISTS (
    FROM contact_changes later
    WHERE later.contact_id = c.contact_id
      AND (later.changed_at, later.change_id) > (c.changed_at, c.change_id)
)

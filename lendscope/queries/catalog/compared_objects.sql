-- uses: entries
-- The old and new catalog row of every column and routine, for each pair of snapshots.
WITH pairs AS (
    SELECT DISTINCT db_id, previous_db_id FROM entries
    WHERE kind = 'snapshot' AND previous_db_id IS NOT NULL
), objects AS (
    SELECT db_id AS snapshot_id, kind, object_name, field_name, field_source, null_flag, source_text
    FROM entries
    WHERE kind IN ('relation_field', 'procedure', 'trigger')
), old_objects AS (
    FROM pairs JOIN objects ON snapshot_id = previous_db_id
), new_objects AS (
    FROM pairs JOIN objects ON snapshot_id = db_id
)
SELECT
    coalesce(n.db_id, o.db_id) AS db_id,
    coalesce(n.previous_db_id, o.previous_db_id) AS previous_db_id,
    coalesce(n.kind, o.kind) AS kind,
    coalesce(n.object_name, o.object_name) AS object_name,
    coalesce(n.field_name, o.field_name) AS field_name,
    CASE WHEN o.kind IS NULL THEN 'added' WHEN n.kind IS NULL THEN 'dropped' END AS presence,
    o AS earlier,
    n AS later
FROM old_objects o
FULL JOIN new_objects n
  ON n.db_id = o.db_id AND n.previous_db_id = o.previous_db_id AND n.kind = o.kind
 AND n.object_name = o.object_name AND n.field_name IS NOT DISTINCT FROM o.field_name

-- uses: relation_listing
-- The user relations that are not views.
SELECT db_id, relation_name AS table_name FROM relation_listing WHERE relation_kind = 'TABLE'

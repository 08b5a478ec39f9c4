-- uses: export_page_parsing
-- The record of each exported object, taken from its page with the least name.
SELECT * FROM export_page_parsing
QUALIFY page = min(page) OVER (PARTITION BY db_id, object_kind, title)

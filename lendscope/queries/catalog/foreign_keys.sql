-- uses: entries
-- Every foreign key whose parent constraint exists.
SELECT
    c.db_id, c.object_name AS fk_name, c.relation_name AS child, c.index_name AS child_index,
    p.relation_name AS parent, p.index_name AS parent_index
FROM entries c
JOIN entries r ON r.db_id = c.db_id AND r.kind = 'ref_constraint' AND r.object_name = c.object_name
JOIN entries p ON p.db_id = c.db_id AND p.kind = 'constraint' AND p.object_name = r.const_name_uq
WHERE c.kind = 'constraint' AND c.constraint_type = 'FOREIGN KEY'

-- Each person's stop-list flag, latest deportation document and stay status.
SELECT
    p.client_id,
    EXISTS (
        SELECT 1
        FROM (SELECT client_id, unnest(moratoria) AS m FROM persons) x
        WHERE x.client_id = p.client_id AND m.is_active = 1 AND m.black_kind = 2
          AND DATE '2026-06-15' BETWEEN m.valid_from AND m.valid_to
    ) AS is_stoplist,
    doc_from,
    doc_to,
    CASE WHEN p.stay_status <> '' THEN p.stay_status ELSE 'No' END AS stay_status
FROM persons p
LEFT JOIN (
    SELECT client_id, d.valid_from AS doc_from, d.valid_to AS doc_to
    FROM (SELECT client_id, unnest(docs) AS d FROM persons)
    WHERE d.doc_type = 'deport_document' AND d.is_deleted = 0
      AND DATE '2026-06-15' BETWEEN d.valid_from AND d.valid_to
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY doc_from DESC, doc_to DESC) = 1
) USING (client_id)

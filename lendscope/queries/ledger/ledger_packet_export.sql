-- uses: ledger_packet_stream
SELECT * EXCLUDE (posting_count, last_entered_at)
FROM ledger_packet_stream
WHERE packet_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'

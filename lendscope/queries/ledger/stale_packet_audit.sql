SELECT
    ref_key AS packet_key, packet_date, excel_done, count(*) AS late_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS late_amount, max(entered_at) AS last_entered_at
FROM lookups JOIN postings ON posting_date = packet_date
WHERE kind = 'packet' AND packet_kind = 1 AND invalid = 0
  AND is_active = 1 AND entered_at::DATE > posting_date
GROUP BY ref_key, packet_date, excel_done

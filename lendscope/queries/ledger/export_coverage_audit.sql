-- uses: posting_fates
SELECT
    posting_date, fate, count(*) AS posting_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM posting_fates
GROUP BY posting_date, fate

-- uses: reported_fees
SELECT
    gateway, date_trunc('month', received_at)::DATE AS month_start, count(*) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
    count(nullif(reported_fee, 0)) AS with_fee,
    count(*) - count(reported_fee) AS unreadable,
    coalesce(sum(reported_fee), 0)::DECIMAL(28, 2) AS waived_fee
FROM reported_fees
WHERE is_digital AND status = 1
GROUP BY gateway, month_start

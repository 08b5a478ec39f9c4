SELECT
    month_end, country, state, count(*) AS loan_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT DISTINCT month_end, loan_id, country, amount, s.state
    FROM (SELECT *, unnest(states) AS s FROM loans)
    JOIN (SELECT last_day(DATE '2025-07-01' + to_months(n::INT)) AS month_end FROM range(12) t(n))
      ON month_end BETWEEN s.valid_from::DATE AND s.valid_to
    WHERE s.is_deleted = 0 AND s.state IS NOT NULL
)
GROUP BY month_end, country, state

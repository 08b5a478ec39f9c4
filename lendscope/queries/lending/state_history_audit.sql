WITH elements AS (
    SELECT
        loan_id, state_pos::INT AS state_pos, s.state, s.valid_from::DATE AS starts_on, s.valid_to
    FROM (
        SELECT loan_id, unnest(states) AS s, generate_subscripts(states, 1) AS state_pos FROM loans
    )
    WHERE s.is_deleted = 0
), sound AS (
    SELECT *, max(valid_to) OVER (
        PARTITION BY loan_id ORDER BY starts_on, valid_to, state_pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until
    FROM elements
    WHERE starts_on <= valid_to
)
SELECT
    loan_id, state_pos, state, starts_on, covered_until,
    if(starts_on <= covered_until, 'overlap', 'gap') AS problem
FROM sound
WHERE starts_on <> covered_until + 1
UNION ALL
SELECT loan_id, state_pos, state, starts_on, NULL, 'broken'
FROM elements
WHERE (starts_on <= valid_to) IS NOT TRUE

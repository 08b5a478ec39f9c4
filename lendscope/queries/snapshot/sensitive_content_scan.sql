WITH table_rows (table_name, fields) AS (
    SELECT 'accounts', to_json(t) FROM accounts t
    UNION ALL SELECT 'assignments', to_json(t) FROM assignments t
    UNION ALL SELECT 'contact_changes', to_json(t) FROM contact_changes t
    UNION ALL SELECT 'gateway_messages', to_json(t) FROM gateway_messages t
    UNION ALL SELECT 'loan_accounts', to_json(t) FROM loan_accounts t
    UNION ALL SELECT 'loans', to_json(t) FROM loans t
    UNION ALL SELECT 'lookups', to_json(t) FROM lookups t
    UNION ALL SELECT 'operations', to_json(t) FROM operations t
    UNION ALL SELECT 'persons', to_json(t) FROM persons t
    UNION ALL SELECT 'phones', to_json(t) FROM phones t
), cells AS (
    SELECT
        table_name,
        column_name,
        nullif(translate(fields ->> column_name, ' -()', ''), '') AS value,
        [try_cast(digit AS INT) FOR digit IN string_split(value, '')] AS digits
    FROM table_rows JOIN information_schema.columns USING (table_name)
    WHERE data_type = 'VARCHAR'
), tested AS (
    SELECT table_name, column_name, value, shape, regexp_full_match(value, pattern) AND CASE shape
        WHEN 'card' THEN list_sum(list_transform(
            list_reverse(digits), lambda d, i: if(i % 2 = 0, 2 * d % 10 + 2 * d // 10, d)
        )) % 10 = 0
        WHEN 'tax_no' THEN list_sum(list_transform(
            [2, 4, 10, 3, 5, 9, 4, 6, 8], lambda weight, i: weight * digits[i]
        )) % 11 % 10 = digits[10]
        ELSE true
    END AS is_match
    FROM cells, (
        VALUES ('email', '[A-Za-z0-9._+]+@[A-Za-z0-9]+([.][A-Za-z0-9]+)+'),
               ('phone', '[+]?[0-9]{10,12}'), ('passport', '[A-Za-z]{2}[0-9]{7}'),
               ('account', '[0-9]{20}'), ('card', '[0-9]{13,19}'), ('tax_no', '[0-9]{10}')
    ) shapes (shape, pattern)
)
SELECT
    table_name,
    column_name,
    shape,
    count(value) AS value_count,
    count(*) FILTER (is_match) AS match_count,
    match_count > 0 AND 2 * match_count >= value_count AS flagged,
    flagged AND NOT regexp_matches(
        column_name,
        'passport|snils|inn|card|phone|email|address|account|iban|fio|name|birth|salary|balance'
        || '|sum|amount|pasport|tel|e_mail|rs|ks|patronymic|dob|income'
    ) AS missed_by_name
FROM tested
GROUP BY table_name, column_name, shape

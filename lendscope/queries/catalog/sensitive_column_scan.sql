-- uses: entries
WITH scanned AS (
    SELECT *, lower(coalesce(field_name, '')) AS name, regexp_matches(
        name,
        'passport|паспорт|snils|снилс|inn|инн|card|карт|phone|телефон|email|почта|address|адрес|'
        || 'account|счет|счёт|iban|fio|фио|surname|фамил|name|имя|birth|salary|зарплат|доход|'
        || 'balance|баланс|sum|amount'
    ) AS is_common
    FROM entries
    WHERE kind = 'relation_field'
)
SELECT
    db_id, object_name AS relation_name, field_name,
    is_common OR regexp_matches(
        name, 'pasport|tel|e_mail|rs|ks|отчество|patronymic|рожден|dob|income|сумма'
    ) AS export_sensitive,
    is_common OR regexp_matches(name, 'отчеств|рожд|сумм') AS dump_sensitive
FROM scanned

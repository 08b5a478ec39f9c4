-- uses: entries
WITH pieces AS (
    SELECT db_id, object_name AS page, coalesce(source_text, '') AS html, list_transform(
        [
            regexp_extract_all(html, '(?is)<h1>(.*?)</h1>', 1)[1],
            regexp_extract_all(html, '(?is)<p>(.*?)</p>', 1)[1]
        ] || list_transform(
            regexp_extract_all(
                html,
                '(?is)<pre(\s[^>]*)?>\s*<code(\s[^>]*)?>.*?</code>\s*</pre>'
                || '|<code(\s[^>]*)?>\s*<pre(\s[^>]*)?>.*?</pre>\s*</code>'
            ),
            lambda block: regexp_extract(block, '(?s)^<[^>]*>\s*<[^>]*>(.*)</\w+>\s*</\w+>$', 1)
        ),
        lambda piece: regexp_replace(piece, '<[^>]*>', '', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
    ) AS texts
    FROM entries
    WHERE kind = 'page'
)
SELECT
    db_id,
    page,
    lower(trim(left(texts[1], nullif(strpos(texts[1], ':'), 0) - 1), ' ')) AS object_kind,
    upper(trim(substr(texts[1], nullif(strpos(texts[1], ':'), 0) + 1), ' ')) AS title,
    trim(texts[2], ' ') AS description,
    (len(string_split(lower(html), '<tr class="in">')) - 1)::INT AS params_in,
    (len(string_split(lower(html), '<tr class="out">')) - 1)::INT AS params_out,
    texts[3:] AS ddl
FROM pieces

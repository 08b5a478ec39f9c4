"""DuckDB reference queries that the tests use to verify the output of selected entry points."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS goes
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

URL_VERDICTS_SQL = """
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), sightings AS (
    SELECT row_no, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 1)
               // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM sightings
    GROUP BY lang, term
    HAVING count(DISTINCT row_no) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), priced AS (
    SELECT lang, source, term, q, count(row_no) AS uses, 1 + 1000000000::HUGEINT * (uses + 1)
               // sum(uses + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN sightings USING (lang, source, term)
    GROUP BY lang, source, term, q
), costs AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS f
    FROM priced a JOIN priced b USING (lang, term)
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, 0 FROM sources a JOIN sources b USING (lang)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM priced WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, sum(f)::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY sum(f) DESC, item)::INT AS rank
FROM costs
WHERE part = 'term' OR item <> source
GROUP BY lang, source, part, item
QUALIFY part = 'pair' OR rank <= 200
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS words
        FROM pieces, range(1, 5) lengths (k)
    )
    GROUP BY ALL
), candidates AS (
    FROM counts WHERE len(words) > 1 AND f >= 30
), inner_phrases AS (
    SELECT lang, words[i:j] AS words, f
    FROM candidates, range(1, 4) starts (i), range(2, 5) ends (j)
    WHERE j <= len(words) AND j - i + 1 < len(words)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    WHERE NOT EXISTS (
        FROM inner_phrases i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 80 * c.f
    )
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

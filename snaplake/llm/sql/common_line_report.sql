WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
lines AS (SELECT row, doc_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS line FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
judged AS (SELECT *, key != '' AND count(DISTINCT row) OVER (PARTITION BY key) >= 10 AS is_common FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_common), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id

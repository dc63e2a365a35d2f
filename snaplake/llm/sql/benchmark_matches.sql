WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, *
    FROM (
        SELECT true AS is_document, doc_id AS id, text FROM documents
        UNION ALL SELECT false, item_id, text FROM benchmark
    )
),
terms AS (
    SELECT row, is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
postings AS (SELECT row, id, term, count(*) AS tf FROM terms WHERE is_document GROUP BY ALL),
corpus AS (SELECT count(DISTINCT row) AS n_documents, sum(tf) AS n_terms FROM postings),
impacts AS (
    SELECT row, id, term, tf,
        100 - 75 + 75 * sum(tf) OVER (PARTITION BY row) * n_documents // n_terms AS m,
        floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight
    FROM postings, corpus
),
scores AS (
    SELECT asked.row AS item, asked.id AS item_id, impacts.id AS doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM terms AS asked JOIN impacts USING (term)
    WHERE NOT is_document GROUP BY asked.row, asked.id, impacts.row, impacts.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10

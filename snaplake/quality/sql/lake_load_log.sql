SELECT source, ingest_date,
    (row_number() OVER (PARTITION BY source, ingest_date ORDER BY loaded_at))::INTEGER AS number,
    'add' AS mode, loaded_at, 'shown' AS state, true AS has_files, count(*) AS row_count
FROM (
    SELECT 'price_quote' AS source, ingest_date, loaded_at FROM price_quote
    UNION ALL SELECT 'bill_of_materials', ingest_date, loaded_at FROM bill_of_materials
    UNION ALL SELECT 'comp_boss', ingest_date, loaded_at FROM comp_boss
)
GROUP BY source, ingest_date, loaded_at

WITH listed AS (
    SELECT table_name AS source, column_name, data_type FROM information_schema.columns
    WHERE table_name IN ('price_quote', 'bill_of_materials', 'comp_boss')
        AND column_name NOT IN ('ingest_date', 'loaded_at')
),
cells AS (
    SELECT 'price_quote' AS source, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (cost + 0 AS cost) FROM quotes))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bill_of_materials', * FROM bills UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'comp_boss', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (height_over_tube + 0 AS height_over_tube) FROM components))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(*) AS copies FROM cells GROUP BY ALL)
SELECT source, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(copies) FILTER (cell = 'NA'), 0)::BIGINT AS na_count,
    coalesce(sum(copies) FILTER (cell = if(data_type = 'DOUBLE', '9999.0', '9999')), 0)::BIGINT AS sentinel_count,
    count(cell) AS distinct_count,
    coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count,
    (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM listed LEFT JOIN counted USING (source, column_name) GROUP BY ALL

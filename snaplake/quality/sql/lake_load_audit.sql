WITH calendar AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
    FROM all_rows
),
counted AS (
    SELECT source, ingest_date, count(DISTINCT loaded_at) AS loads, count(content) AS row_count,
        count(DISTINCT content) AS distinct_rows, count(*) FILTER (loaded_at::DATE > ingest_date) AS late_rows
    FROM calendar CROSS JOIN (VALUES ('price_quote'), ('bill_of_materials'), ('comp_boss')) AS sources(source)
    LEFT JOIN all_rows USING (source, ingest_date) GROUP BY ALL
)
SELECT *, row_count / (
    SELECT arg_max(e.row_count, e.ingest_date) FROM counted e
    WHERE e.source = c.source AND e.ingest_date < c.ingest_date AND e.row_count > 0
) AS volume_ratio
FROM counted c

WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY ingest_date DESC) AS age FROM price_quote),
counted AS (
    SELECT * EXCLUDE (ingest_date, loaded_at, age),
        count(*) FILTER (age = 2) AS old_count, count(*) FILTER (age = 1) AS new_count
    FROM aged GROUP BY ALL
)
SELECT *, CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM counted WHERE old_count != new_count

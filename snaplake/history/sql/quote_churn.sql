WITH days AS (
    SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS day_before FROM price_quote GROUP BY 1
),
seen AS (
    SELECT *, min(ingest_date) OVER (PARTITION BY tube_assembly_id, supplier, quote_date, quantity) AS first_seen
    FROM daily_prices
),
earlier AS (
    SELECT tube_assembly_id, supplier, quote_date, quantity, days.ingest_date, cost AS old_cost
    FROM daily_prices p JOIN days ON p.ingest_date = day_before
)
SELECT ingest_date, count(cost) AS quotes, count(*) FILTER (first_seen = ingest_date) AS added,
    count(*) FILTER (first_seen < ingest_date AND old_cost IS NULL) AS returned,
    count(*) FILTER (cost IS NULL) AS withdrawn,
    count(*) FILTER (cost > old_cost) AS raised, count(*) FILTER (cost < old_cost) AS lowered
FROM seen FULL JOIN earlier USING (tube_assembly_id, supplier, quote_date, quantity, ingest_date) GROUP BY 1

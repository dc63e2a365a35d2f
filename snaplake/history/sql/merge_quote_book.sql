SELECT tube_assembly_id, supplier, quote_date, quantity, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
    arg_min(price, ingest_date) AS first_cost, arg_max(price, ingest_date) AS cost,
    (count(*) FILTER (price != previous))::INTEGER AS price_changes,
    max(ingest_date) < (SELECT max(ingest_date) FROM price_quote) AS withdrawn
FROM (
    SELECT * RENAME (cost AS price),
        lag(cost) OVER (PARTITION BY tube_assembly_id, supplier, quote_date, quantity ORDER BY ingest_date) AS previous
    FROM daily_prices
)
GROUP BY 1, 2, 3, 4

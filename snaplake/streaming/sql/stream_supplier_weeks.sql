SELECT supplier, date_trunc('week', quote_date)::DATE AS week_start,
    count(DISTINCT (tube_assembly_id, quote_date, quantity)) AS quotes,
    min(cost) FILTER (isfinite(cost)) AS min_cost, max(cost) FILTER (isfinite(cost)) AS max_cost,
    max(ingest_date) AS last_ingest_date
FROM price_quote
WHERE tube_assembly_id IS NOT NULL AND supplier IS NOT NULL AND quote_date IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL

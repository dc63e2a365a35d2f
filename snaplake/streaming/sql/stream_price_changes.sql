SELECT * EXCLUDE (cost), lag(ingest_date) OVER series AS previous_date, lag(cost) OVER series AS previous_cost, cost
FROM daily_prices WINDOW series AS (PARTITION BY tube_assembly_id, supplier, quote_date, quantity ORDER BY ingest_date)
QUALIFY cost != previous_cost

SELECT * EXCLUDE (loaded_at) FROM price_quote QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ingest_date)

SELECT DISTINCT * EXCLUDE (ingest_date, loaded_at) FROM price_quote

SELECT * FROM price_quote
WHERE loaded_at < (SELECT max(loaded_at) FROM price_quote)
QUALIFY ingest_date = max(ingest_date) OVER ()

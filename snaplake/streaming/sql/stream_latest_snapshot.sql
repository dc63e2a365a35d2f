SELECT * EXCLUDE (loaded_at) FROM comp_boss QUALIFY rank() OVER (ORDER BY ingest_date DESC, loaded_at DESC) = 1

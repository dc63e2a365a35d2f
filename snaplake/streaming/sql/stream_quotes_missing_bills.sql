SELECT ingest_date, tube_assembly_id, count(*) AS quotes FROM price_quote q
WHERE tube_assembly_id IS NOT NULL AND NOT EXISTS (
    FROM bill_of_materials b WHERE b.tube_assembly_id = q.tube_assembly_id AND q.ingest_date - b.ingest_date IN (0, 1)
)
GROUP BY ALL

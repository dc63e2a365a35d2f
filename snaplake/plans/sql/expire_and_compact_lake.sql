SELECT source, ingest_date,
    if(rank() OVER (PARTITION BY source ORDER BY ingest_date DESC) <= 3, 'kept', 'expired') AS action,
    count(*) AS rows_before, if(action = 'kept', rows_before, 0) AS rows_after
FROM all_rows GROUP BY source, ingest_date

WITH marked AS (SELECT *, max(ingest_date) OVER (PARTITION BY source) AS newest FROM all_rows)
SELECT source, newest::TIMESTAMP AS partition_time, 'carga_' || strftime(newest, '%d%m%Y') AS load_folder,
    count(*) FILTER (ingest_date = newest) AS snapshot_rows, count(*) AS total_rows, max(loaded_at) AS last_arrival,
    ((SELECT max(ingest_date) FROM all_rows) - newest)::INTEGER AS days_behind
FROM marked GROUP BY source, newest

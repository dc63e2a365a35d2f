WITH spans AS (
    SELECT component_id, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen FROM comp_boss GROUP BY 1
),
winners AS (
    SELECT DISTINCT ON (component_id) * EXCLUDE (ingest_date, loaded_at) FROM comp_boss
    ORDER BY ingest_date DESC, loaded_at DESC, COLUMNS(* EXCLUDE (ingest_date, loaded_at)) DESC NULLS LAST
)
SELECT *, last_seen = (SELECT max(ingest_date) FROM comp_boss) AS active FROM winners JOIN spans USING (component_id)

WITH steps AS (
    SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS day_before FROM bill_of_materials GROUP BY 1
),
contents AS (
    SELECT tube_assembly_id, ingest_date, list(DISTINCT componente) AS parts FROM slot_history
    WHERE componente != 'NA' GROUP BY ALL
),
swaps AS (
    SELECT later.tube_assembly_id, later.ingest_date,
        [part FOR part IN earlier.parts IF NOT list_contains(later.parts, part)] AS gone,
        [part FOR part IN later.parts IF NOT list_contains(earlier.parts, part)] AS come
    FROM contents later JOIN steps USING (ingest_date)
    JOIN contents earlier ON earlier.tube_assembly_id = later.tube_assembly_id AND earlier.ingest_date = day_before
)
SELECT gone[1] AS replaced, come[1] AS replacement, count(DISTINCT tube_assembly_id) AS assemblies,
    min(ingest_date) AS first_date, max(ingest_date) AS last_date
FROM swaps WHERE len(gone) = 1 AND len(come) = 1 GROUP BY ALL

WITH recorded AS (
    SELECT table_name AS source, list(column_name) AS wanted FROM information_schema.columns
    WHERE table_name IN ('price_quote', 'bill_of_materials', 'comp_boss')
        AND column_name NOT IN ('ingest_date', 'loaded_at')
    GROUP BY 1
),
checked AS (
    SELECT *,
        (SELECT count(*) FROM split_lines l WHERE l.file_id = h.file_id) AS line_count,
        coalesce((
            SELECT list(DISTINCT column_name ORDER BY column_name) FROM landing_values v
            WHERE v.file_id = h.file_id AND misfits AND list_contains(wanted, column_name)
        ), []) AS conflicting_columns
    FROM headers h JOIN recorded USING (source)
)
SELECT file_id, source, len(conflicting_columns) = 0 AS accepted, if(accepted, line_count, 0) AS rows_loaded,
    list_sort(list_distinct([n FOR n IN names IF NOT list_contains(wanted, n)])) AS dropped_columns,
    list_sort([n FOR n IN wanted IF NOT list_contains(names, n)]) AS missing_columns,
    conflicting_columns
FROM checked

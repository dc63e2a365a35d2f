WITH newest AS (
    SELECT * FROM all_rows WHERE source != 'price_quote'
        QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY source)
),
repeated AS (
    SELECT source, id, count(*) AS row_count, count(DISTINCT content) AS variant_count, list(content) AS contents
    FROM newest WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT source, id, row_count, variant_count, list_sort([
    name FOR name IN json_keys(contents[1])
        IF len(list_distinct([[json_extract_string(c, name)] FOR c IN contents])) > 1
]) AS differing_columns
FROM repeated

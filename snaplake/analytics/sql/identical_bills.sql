WITH contents AS (
    SELECT tube_assembly_id, list_sort(list(DISTINCT [componente, coalesce(quantidade, 'NA')])) AS content FROM slots
    WHERE tube_assembly_id IS NOT NULL AND componente != 'NA' GROUP BY 1
)
SELECT tube_assembly_id, min(tube_assembly_id) OVER alike AS representative, count(*) OVER alike AS group_size,
    len(content)::INTEGER AS pair_count
FROM contents WINDOW alike AS (PARTITION BY content) QUALIFY group_size > 1

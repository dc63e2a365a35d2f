WITH steps AS (
    SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date
    FROM bill_of_materials GROUP BY 1 QUALIFY previous_date IS NOT NULL
),
lists AS (
    SELECT ingest_date AS held_on, tube_assembly_id, componente AS component_id,
        list_sort(list(DISTINCT coalesce(quantidade, 'NA'))) AS quantities
    FROM slot_history WHERE tube_assembly_id IS NOT NULL AND componente != 'NA' GROUP BY ALL
),
earlier AS (SELECT * EXCLUDE (held_on) RENAME (quantities AS old_quantities)
    FROM steps JOIN lists ON held_on = previous_date),
later AS (SELECT * EXCLUDE (held_on) RENAME (quantities AS new_quantities)
    FROM steps JOIN lists ON held_on = ingest_date)
SELECT ingest_date, tube_assembly_id, component_id, previous_date,
    CASE WHEN old_quantities IS NULL THEN 'added' WHEN new_quantities IS NULL THEN 'removed'
        ELSE 'requantified' END AS change,
    old_quantities, new_quantities
FROM earlier FULL JOIN later USING (ingest_date, previous_date, tube_assembly_id, component_id)
WHERE old_quantities IS DISTINCT FROM new_quantities

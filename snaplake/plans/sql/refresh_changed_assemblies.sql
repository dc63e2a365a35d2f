WITH old_state AS (
    SELECT tube_assembly_id, attributes AS earlier FROM nested_history
    WHERE bill_day = (SELECT DISTINCT ingest_date FROM bill_of_materials ORDER BY 1 DESC LIMIT 1 OFFSET 1)
        AND component_day = (SELECT DISTINCT ingest_date FROM comp_boss ORDER BY 1 DESC LIMIT 1 OFFSET 1)
)
SELECT tube_assembly_id,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN attributes IS NULL THEN 'delete' ELSE 'update' END AS change,
    attributes
FROM old_state FULL JOIN nested USING (tube_assembly_id)
WHERE tube_assembly_id IS NOT NULL AND earlier IS DISTINCT FROM attributes

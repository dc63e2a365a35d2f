WITH named AS (
    SELECT tube_assembly_id, count(*) AS parts,
        count(*) FILTER (component_id IN (SELECT component_id FROM components)) AS known
    FROM uses GROUP BY 1
),
classed AS (
    SELECT tube_assembly_id, CASE
        WHEN tube_assembly_id IS NULL THEN 'no_id'
        WHEN NOT EXISTS (FROM bills b WHERE b.tube_assembly_id = q.tube_assembly_id) THEN 'no_bill'
        WHEN parts IS NULL THEN 'empty_bill'
        WHEN known = 0 THEN 'none_known'
        WHEN known = parts THEN 'all_known'
        ELSE 'some_known'
    END AS status
    FROM quotes q LEFT JOIN named USING (tube_assembly_id)
)
SELECT status, count(*) AS quotes, count(DISTINCT tube_assembly_id) AS assemblies,
    count(*) / (SELECT count(*) FROM classed) AS share
FROM classed GROUP BY 1

WITH types AS (
    SELECT DISTINCT tube_assembly_id, component_type_id FROM slots JOIN components ON componente = component_id
    WHERE component_type_id IS NOT NULL
),
dated AS (SELECT *, year(quote_date)::INTEGER AS quote_year FROM costed_quotes WHERE quote_date IS NOT NULL),
cells AS (
    SELECT 'type_year' AS level, component_type_id, quote_year, tube_assembly_id, cost
    FROM dated JOIN types USING (tube_assembly_id)
    UNION ALL SELECT 'type', component_type_id, NULL, tube_assembly_id, cost
    FROM dated JOIN types USING (tube_assembly_id)
    UNION ALL SELECT 'year', NULL, quote_year, tube_assembly_id, cost
    FROM dated SEMI JOIN types USING (tube_assembly_id)
    UNION ALL SELECT 'total', NULL, NULL, tube_assembly_id, cost FROM dated SEMI JOIN types USING (tube_assembly_id)
)
SELECT level, component_type_id, quote_year, count(*) AS quotes, count(DISTINCT tube_assembly_id) AS assemblies,
    avg(cost) AS mean_cost, min(cost) AS min_cost, max(cost) AS max_cost
FROM cells GROUP BY ALL

WITH matches AS (
    SELECT tube_assembly_id, componente, quantidade, component_type_id, weight,
        count(*) OVER (PARTITION BY tube_assembly_id) AS matched
    FROM slots JOIN components ON componente = component_id
)
SELECT q.tube_assembly_id AS price_id, supplier, quote_date, quantity, cost,
    componente, quantidade, component_type_id, weight, coalesce(matched, 0)::INTEGER AS line_count
FROM quotes q LEFT JOIN matches m ON q.tube_assembly_id = m.tube_assembly_id

WITH known AS (
    SELECT tube_assembly_id, list({componente: componente, quantidade: quantidade, weight: weight}
        ORDER BY componente DESC, quantidade DESC, weight DESC) AS parts
    FROM slots JOIN components ON componente = component_id GROUP BY 1
)
SELECT q.* EXCLUDE (loaded_at) RENAME (tube_assembly_id AS price_id), parts AS components
FROM price_quote q LEFT JOIN known k ON q.tube_assembly_id = k.tube_assembly_id
